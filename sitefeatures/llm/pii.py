"""Personal data in texts: fixed patterns plus a character tagger for what they miss.

The patterns find well-formed mail addresses, IPv4 addresses, payment cards and phone
numbers. A bidirectional LSTM with CRF transitions, trained on made-up labelled spans, then
reads overlapping windows and adds spans in looser notations, such as numbers that run into
each other, phones without a country code or addresses with spaces. An added span must hold
a digit or an @, satisfy its kind's own checks and not overlap a pattern's span; windows
without a digit and @ can therefore be settled without reading them.

Each character takes its tag from the window it lies most central in, so spans do not
depend on where a window ends. Null and empty texts have no spans. Texts of any length are
read whole; repeated documents get equal spans. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.llm.corpus import read_table
from sitefeatures.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")

LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLTALE = re.compile(r"[0-9@]")

WINDOW, STRIDE = 128, 64
LETTERS = 96  # ids 1 to 95 are the printable ASCII characters, 0 is anything else

Span = tuple[int, int, int]  # start, index of the kind, end


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and luhn(digits)


def is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def emails(text: str) -> list[tuple[int, int]]:
    """Matches of local part, @ and dotted domain, each found from its @ in linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", domain.end() if domain else at + 1)
    return found


def pattern_spans(text: str) -> list[Span]:
    found = [(a, 0, b) for a, b in emails(text)]
    for kind, pattern, holds in ((1, IP, is_ip), (2, CARD, is_card), (3, PHONE, is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return sorted(found)


def letter_ids(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where((codes >= 32) & (codes < 127), codes - 31, 0).astype(np.uint8)


def training_windows(count: int = 4096, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Made-up texts of one window each, with the tag of every character (0: none)."""
    draw = np.random.default_rng(seed)

    def pick(options):
        return options[int(draw.integers(len(options)))]

    def number(size: int) -> str:
        return "".join(map(str, draw.integers(0, 10, size)))

    def word() -> str:
        parts = "an er in the on de la ou ch st io ber gen que ment los ad os ion re ly".split()
        return "".join(pick(parts) for _ in range(draw.integers(1, 5)))

    def email() -> str:
        at, dot = pick(["@", "@", "@", " @ ", " @"]), pick([".", ".", ".", " . "])
        return (pick([word(), f"{word()}.{number(2)}", f"{word()}_{word()}"]) + at
                + word() + pick(["", number(1)]) + dot + pick(["com", "org", f"{word()}.net"]))

    def ip() -> str:
        return pick([".", ".", " . "]).join(str(draw.integers(0, 256)) for _ in range(4))

    def card() -> str:
        sep = pick(["", "", " ", "-", ".", "/"])
        return sep.join(number(4) for _ in range(4)) if draw.random() < 0.8 else number(15)

    def phone() -> str:
        return pick([f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}", f"({number(3)}) {number(3)}-{number(4)}",
                     f"{number(3)}-{number(3)}-{number(4)}", f"00{number(2)} {number(2)} {number(7)}",
                     f"0{number(2)}/{number(7)}", f"+{number(2)} {number(3)} {number(6)}"])

    def other() -> str:
        return pick([str(draw.integers(1900, 2100)), f"{number(1)}.{number(1)}", f"{number(2)}.{number(2)}.2024",
                     'token = "' + "".join(pick("0123456789abcdef") for _ in range(40)) + '"',
                     f"{number(2)}:{number(2)}", f"{number(3)} {word()}"])

    makers = (email, ip, card, phone)
    ids, tags = np.empty((count, WINDOW), np.uint8), np.zeros((count, WINDOW), np.uint8)
    for row in range(count):
        text, marks = "", []
        while len(text) < 2 * WINDOW:
            kind = int(draw.integers(0, 18))
            part = makers[kind]() if kind < 4 else other() if kind < 6 else word()
            text += part + pick([" ", " ", " ", ", ", ". ", "\n"])
            marks += [kind + 1 if kind < 4 else 0] * len(part) + [0] * (len(text) - len(marks) - len(part))
        cut = int(draw.integers(0, WINDOW))
        ids[row], tags[row] = letter_ids(text)[cut:cut + WINDOW], marks[cut:cut + WINDOW]
    return ids, tags


@lru_cache(maxsize=1)
def default_tagger(rounds: int = 200) -> Tagger:
    """The tagger fitted to the made-up windows; always the same weights."""
    return Tagger(LETTERS, len(KINDS) + 1).fit(*training_windows(), rounds=rounds)


def tag_texts(texts: list[str], tagger: Tagger, batch: int = 1024) -> list[dict[int, np.ndarray]]:
    """Per text, tags of the ``STRIDE`` characters from each start where a window was read.

    Windows start at every multiple of ``STRIDE`` from -32 on and overlap by half. Each
    settles its middle, so the middles tile the text.
    """
    edge = (WINDOW - STRIDE) // 2
    wanted = []
    for row, text in enumerate(texts):
        starts = {s for m in TELLTALE.finditer(text)
                  for s in range(max(0, (m.start() - WINDOW + edge) // STRIDE + 1),
                                 (m.start() + edge) // STRIDE + 1)}
        wanted += [(row, s * STRIDE) for s in sorted(starts) if s * STRIDE < len(text)]
    settled: list[dict[int, np.ndarray]] = [{} for _ in texts]
    for at in range(0, len(wanted), batch):
        part = wanted[at:at + batch]
        ids = np.zeros((len(part), WINDOW), np.uint8)
        for i, (row, start) in enumerate(part):
            low = max(0, start - edge)
            seen = letter_ids(texts[row][low:start - edge + WINDOW])
            ids[i, low - start + edge:low - start + edge + len(seen)] = seen
        for (row, start), tags in zip(part, tagger.decode(ids)):
            settled[row][start] = tags[edge:edge + STRIDE]
    return settled


def _span(text: str, start: int, end: int, tag: int) -> Span | None:
    """A tagged run grown to whole words and checked against its kind."""
    while start > 0 and text[start - 1].isalnum():
        start -= 1
    while end < len(text) and text[end].isalnum():
        end += 1
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    found = text[start:end]
    tight = re.sub(r"[ \[\]]", "", found)
    holds = {
        1: lambda: [(0, len(tight))] == emails(tight),
        2: lambda: bool(IP.fullmatch(tight)) and is_ip(tight),
        3: lambda: not re.search(r"[^0-9 ./_-]", found) and is_card(found),
        4: lambda: not re.search(r"[^0-9 ()./+-]", found) and is_phone(found)
        and len(re.split("[^0-9]+", found.strip("+("))) > 1,
    }
    return (start, tag - 1, end) if found and holds[tag]() else None


def added_spans(text: str, settled: dict[int, np.ndarray], known: list[Span]) -> list[Span]:
    """Spans from the tags of all windows together, apart from the known ones."""
    found: list[Span] = []
    run = None

    def close():
        span = run and _span(text, run[0], run[1], run[2])
        if span and not any(span[0] < k[2] and k[0] < span[2] for k in [*known, *found]):
            found.append(span)

    for start in sorted(settled):
        tags = settled[start][:len(text) - start]
        for i in np.flatnonzero(tags):
            at, tag = start + int(i), int(tags[i])
            if run and run[1] == at and run[2] == tag:
                run[1] = at + 1
            else:
                close()
                run = [at, at + 1, tag]
    close()
    return found


def find_all(texts: list[str | None], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """Per text, the spans of the patterns, and all spans."""
    full = [t or "" for t in texts]
    out = []
    for text, settled in zip(full, tag_texts(full, tagger)):
        base = pattern_spans(text) if settled else []
        out.append((base, sorted(base + added_spans(text, settled, base))))
    return out


def shown(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _telling(text: Column) -> Column:
    """The text if it can hold personal data at all, else null, which saves its transfer."""
    return F.when(text.rlike(TELLTALE.pattern), text)


def find_spans(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
               tagger: Tagger | None = None) -> DataFrame:
    """``base`` and ``spans`` (start, kind, end) per document."""
    model = tagger or default_tagger()
    kind = "array<struct<start:int,kind:string,end:int>>"

    @F.pandas_udf(f"struct<base:{kind},spans:{kind}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = find_all(texts.tolist(), model)
        return pd.DataFrame({name: [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in row[side]]
                                    for row in found] for side, name in enumerate(("base", "spans"))})

    return docs.select(*keep, find(_telling(F.col(text))).alias("_f")).select(*keep, "_f.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by kind, and the spans, for every document."""
    found = find_spans(read_table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def redact(docs: DataFrame, text: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """The documents with every span replaced by its kind in brackets."""
    model = tagger or default_tagger()

    @F.pandas_udf("string")
    def cover(texts: pd.Series) -> pd.Series:
        out = []
        for full, (_, spans) in zip(texts, find_all(texts.tolist(), model)):
            parts, done = [], 0
            for start, kind, end in spans:
                if start >= done:
                    parts += [full[done:start], f"[{KINDS[kind].upper()}]"]
                done = max(done, end)
            out.append(None if full is None else "".join([*parts, full[done:]]))
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, F.coalesce(cover(_telling(F.col(text))), F.col(text)))
