"""Phrases whose words occur together far more often than their parts do.

Counting runs on weighted acyclic automata: a state is a prefix, an arc adds a word and
carries the count of the phrase it completes. Tasks build them level by level from the
sorted n-grams of their texts, unite them as they go, and split them by prefix range for the
shuffle, so a prefix is sent once for all its continuations. Each range then unites the
automata of all tasks and sums their weights. Arcs that leave one state stay in one range, at
most one for every word there is.

Three passes are made: over single words, over pairs, and over longer phrases. A pair can only
be frequent if both words are, and a longer phrase only if all its pairs are, so each pass
leaves out whatever the one before rules out. Bit maps of fixed size tell them apart, in which
a collision only keeps a phrase too many.

The counted phrases are then composed with themselves: each cut of a phrase looks up both of
its parts. A part that very many phrases share is broadcast, as there can be few of those.

Only ``text`` and ``lang`` are read. Null and empty texts have no words, a null language is
``und``, repeated documents count each time, and an empty table gives no phrases. Texts of any
length are read whole; long ones are taken in steps that end between pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitefeatures.llm.corpus import attach, read_table
from sitefeatures.session import ensure_checkpoint_dir

LONGEST = 4              # words in a phrase
LEAST = 30               # occurrences a phrase needs
TOP = 2000               # phrases reported per language
NESTED_PERCENT = 80      # a phrase is dropped if a longer one holds this share of its occurrences
BREAKS = b".,;:!?\n\x0b\x0c\r"
STEP_BYTES = 8_000_000   # text counted at a time
HELD_ARCS = 2_000_000    # arcs a task unites before it hands them on
RANGE_BYTES = 32_000_000  # text per prefix range, which bounds what is united in one place
FLAGS = 2**26            # bits of a map of frequent words or pairs
BLOCK_FLAGS = 32_768     # bits of one block that Spark's bitmap functions make
PAIR_FACTOR = 31         # weighs the first word's code in a pair's

KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(BREAKS)] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

SHARD = "range int, words array<string>, sizes array<int>, parents binary, arcs binary, weights binary"
COUNTED = "lang string, phrase string, size int, n long"


@dataclass
class Level:
    """Arcs sorted by the state they leave (an arc of the level before) and their word."""

    parent: np.ndarray
    word: np.ndarray
    weight: np.ndarray


@dataclass
class CountAutomaton:
    """Level 0 holds languages with their word counts, level n phrases of n words."""

    words: pa.StringArray
    levels: list[Level]

    def __len__(self) -> int:
        return sum(len(level.word) for level in self.levels)

    def padded(self, longest: int) -> CountAutomaton:
        """The same with empty levels up to phrases of ``longest`` words."""
        none = np.empty(0, np.int64)
        self.levels += [Level(none, none, none) for _ in range(longest + 1 - len(self.levels))]
        return self

    def restrict(self, keep: list[np.ndarray]) -> CountAutomaton:
        """Only the marked arcs and the way to them, which weighs nothing unless marked too."""
        levels, need = [], np.zeros(0, bool)
        for depth in range(len(self.levels) - 1, -1, -1):
            level, need_here = self.levels[depth], keep[depth].copy()
            if levels:
                need_here[self.levels[depth + 1].parent[need]] = True
                levels[0].parent = (np.cumsum(need_here) - 1)[levels[0].parent]
            levels.insert(0, Level(level.parent[need_here], level.word[need_here],
                                   np.where(keep[depth], level.weight, 0)[need_here]))
            need = need_here
        used = np.unique(np.concatenate([level.word for level in levels]))
        for level in levels:
            level.word = np.searchsorted(used, level.word)
        return CountAutomaton(self.words.take(pa.array(used)), levels)

    def owners(self, ranges: int) -> list[np.ndarray]:
        """The range of every arc: words by their own prefix, longer phrases by the state they leave."""
        words, owners, state = word_codes("", self.words).astype(np.uint64), [], np.zeros(1, np.uint64)
        for depth, level in enumerate(self.levels):
            left = state[level.parent]
            state = (left * np.uint64(0x9E3779B97F4A7C15) + words[level.word] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
            chosen = state if depth < 2 else left
            owners.append(((chosen >> np.uint64(33)) % np.uint64(ranges)).astype(np.int32))
        return owners

    def phrases(self) -> tuple[pa.Array, list[pa.Array]]:
        """Language of every word's state and the texts of all phrases, level by level."""
        langs = self.words.take(pa.array(self.levels[0].word))
        texts, home, homes = None, np.arange(len(langs)), [langs]
        spelled = [pa.array([""] * len(langs))]
        for level in self.levels[1:]:
            own = self.words.take(pa.array(level.word))
            texts = own if texts is None else pc.binary_join_element_wise(texts.take(pa.array(level.parent)), own, " ")
            home = home[level.parent]
            homes.append(langs.take(pa.array(home)))
            spelled.append(texts)
        return homes, spelled


def word_codes(lang: str, words: pa.Array) -> np.ndarray:
    start = zlib.crc32(f"{lang} ".encode())
    return np.fromiter((zlib.crc32(w.encode(), start) for w in words.to_pylist()), np.int64, len(words))


def make_flags(counted: DataFrame) -> np.ndarray:
    """Bit map of ``FLAGS`` bits in which the place of every counted word or pair is set."""
    code = F.aggregate(F.split("phrase", " "), F.lit(0).cast("long"), lambda code, word: code * PAIR_FACTOR + F.crc32(
        F.concat_ws(" ", "lang", word).cast("binary")))
    # Spark's bitmap functions count from 1.
    blocks = (counted.select((code % FLAGS + 1).alias("place"))
              .groupBy(F.bitmap_bucket_number("place").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))).collect()
    flags = np.zeros((FLAGS // BLOCK_FLAGS + 1, BLOCK_FLAGS // 8), np.uint8)
    for row in blocks:
        flags[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return flags[1:].ravel()


def has_flag(flags: np.ndarray, code: np.ndarray) -> np.ndarray:
    place = code % FLAGS
    return (flags[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def count(lang: str, text: bytes, longest: int = LONGEST, words_kept: np.ndarray | None = None,
          pairs_kept: np.ndarray | None = None) -> CountAutomaton:
    """Automaton of all phrases of one text, or of those whose words and pairs have their bits set."""
    raw = np.frombuffer(text, np.uint8)
    kind = KIND[raw]
    letters = kind == 0
    edge = np.diff(np.concatenate([[False], letters, [False]]).view(np.int8))
    start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    piece = np.cumsum(kind == 2, dtype=np.int32)[start] if len(start) else np.empty(0, np.int32)
    ends = np.concatenate([[0], np.cumsum(stop - start)])
    coded = pa.LargeStringArray.from_buffers(
        len(start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(LOWER[raw[letters]])).dictionary_encode()
    words = pa.concat_arrays([coded.dictionary.cast(pa.string()), pa.array([lang])])
    ids, size = coded.indices.to_numpy().astype(np.int64), len(words)
    tally = np.bincount(ids, minlength=size)[:-1]
    automaton = CountAutomaton(words, [Level(np.zeros(1, np.int64), np.array([size - 1]), np.array([len(ids)]))])
    if len(ids) < 2 or longest < 2:
        single = np.arange(size - 1)
        automaton.levels.append(Level(np.zeros(len(single), np.int64), single, tally))
        return automaton.padded(longest)
    codes = word_codes(lang, words)
    usable = (np.ones(size, bool) if words_kept is None else has_flag(words_kept, codes))[ids]
    joined = np.append(usable[:-1] & usable[1:] & (piece[:-1] == piece[1:]), False)
    if pairs_kept is not None:
        at = np.flatnonzero(joined)
        joined[at] = has_flag(pairs_kept, codes[ids[at]] * PAIR_FACTOR + codes[ids[at + 1]])
    single = np.unique(ids if words_kept is None and pairs_kept is None else ids[joined])
    automaton.levels.append(Level(np.zeros(len(single), np.int64), single, tally[single]))
    at = np.flatnonzero(joined)
    state = np.searchsorted(single, ids[at])
    for n in range(2, longest + 1):
        arcs, state, weight = np.unique(state * size + ids[at + n - 1], return_inverse=True, return_counts=True)
        automaton.levels.append(Level(arcs // size, arcs % size, weight))
        onwards = joined[at + n - 1]
        at, state = at[onwards], state[onwards]
    return automaton


def unite(automata: list[CountAutomaton]) -> CountAutomaton:
    """One automaton with the summed weights of several of the same depth."""
    if len(automata) == 1:
        return automata[0]
    coded = pa.concat_arrays([a.words for a in automata]).dictionary_encode()
    size, ids = len(coded.dictionary), coded.indices.to_numpy().astype(np.int64)
    ids = np.split(ids, np.cumsum([len(a.words) for a in automata])[:-1])
    states, levels = [np.zeros(1, np.int64)] * len(automata), []
    for depth in range(len(automata[0].levels)):
        own = [a.levels[depth] for a in automata]
        keys = np.concatenate([s[level.parent] * size + i[level.word] for s, i, level in zip(states, ids, own)])
        arcs, place = np.unique(keys, return_inverse=True)
        weight = np.zeros(len(arcs), np.int64)
        np.add.at(weight, place, np.concatenate([level.weight for level in own]))
        levels.append(Level(arcs // size, arcs % size, weight))
        states = np.split(place, np.cumsum([len(level.word) for level in own])[:-1])
    return CountAutomaton(coded.dictionary, levels)


def _steps(texts: Iterable[str | None]) -> Iterator[bytes]:
    """The texts joined into stretches of about ``STEP_BYTES``, cut only between pieces."""
    held, size = [], 0
    for text in texts:
        rest = (text or "").encode()
        while len(rest) > STEP_BYTES:
            cut = max(rest.rfind(bytes([b]), 0, STEP_BYTES) for b in BREAKS)
            if cut < 0:
                break
            yield rest[:cut]
            rest = rest[cut:]
        held.append(rest)
        size += len(rest) + 1
        if size >= STEP_BYTES:
            yield b"\n".join(held)
            held, size = [], 0
    if held:
        yield b"\n".join(held)


def _packed(arrays: list[np.ndarray]) -> bytes:
    """Numbers with equal bytes side by side, which compress well."""
    planes = np.concatenate(arrays).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, sizes: list[int]) -> list[np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 8 * sum(sizes), "zstd"), np.uint8)
    flat = planes.reshape(8, -1).T.copy().view("<i8").ravel()
    return np.split(flat, np.cumsum(sizes)[:-1])


def _shards(automaton: CountAutomaton, ranges: int, shortest: int) -> Iterator[pa.RecordBatch]:
    """The automaton split by prefix range; arcs below level ``shortest`` only lead the way."""
    owners = [own if depth >= shortest else np.full(len(own), -1) for depth, own in enumerate(automaton.owners(ranges))]
    for r in np.unique(np.concatenate(owners)).tolist():
        if r < 0:
            continue
        part = automaton.restrict([own == r for own in owners])
        columns = [_packed([getattr(level, name) for level in part.levels]) for name in ("parent", "word", "weight")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r], pa.int32()), pa.array([part.words.to_pylist()], pa.list_(pa.string())),
             pa.array([[len(level.word) for level in part.levels]], pa.list_(pa.int32())),
             *[pa.array([c], pa.binary()) for c in columns]],
            ["range", "words", "sizes", "parents", "arcs", "weights"])


def count_phrases(docs: DataFrame, shortest: int, longest: int, least: int, ranges: int,
                  words_kept: Broadcast | None = None, pairs_kept: Broadcast | None = None) -> DataFrame:
    """``(lang, phrase, size, n)`` of phrases of some lengths with ``least`` occurrences.

    A row of size 0 counts all words of its language.
    """
    kept = lambda flags: flags.value if flags else None

    def build(batches):
        held: list[CountAutomaton] = []
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                texts = batch.column("text").filter(pc.equal(langs, lang))
                for text in _steps(t.as_py() for t in texts):
                    held.append(count(lang, text, longest, kept(words_kept), kept(pairs_kept)))
                    if sum(map(len, held)) > HELD_ARCS:
                        yield from _shards(unite(held), ranges, shortest)
                        held = []
        if held:
            yield from _shards(unite(held), ranges, shortest)

    def total(table: pa.Table) -> pa.Table:
        held, size = [], 0
        for row in table.to_batches(max_chunksize=1):
            words, sizes, *packed = (row.column(c)[0] for c in ("words", "sizes", "parents", "arcs", "weights"))
            levels = zip(*[_unpacked(p.as_py(), sizes.as_py()) for p in packed])
            held.append(CountAutomaton(words.values, [Level(*level) for level in levels]))
            size += len(held[-1])
            if size > 2 * len(held[0]) + HELD_ARCS:
                held = [unite(held)]
                size = len(held[0])
        whole = unite(held)
        whole = whole.restrict([level.weight >= (least if depth else 1) for depth, level in enumerate(whole.levels)])
        homes, spelled = whole.phrases()
        columns = [pa.chunked_array(homes), pa.chunked_array(spelled)]
        sizes = np.repeat(np.arange(len(spelled), dtype=np.int32), [len(s) for s in spelled])
        weights = np.concatenate([level.weight for level in whole.levels])
        return pa.table([*columns, pa.array(sizes), pa.array(weights)],
                        ["lang", "phrase", "size", "n"]).filter(pa.array(weights > 0))

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(build, SHARD).groupBy("range").applyInArrow(total, COUNTED)


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """As :func:`count_phrases` for all lengths, stored."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    flags = lambda counted: spark.sparkContext.broadcast(make_flags(counted))
    words = count_phrases(docs, 0, 1, least, ranges).checkpoint()
    pairs = count_phrases(docs, 2, 2, least, ranges, words_kept=flags(words.filter("size = 1"))).checkpoint()
    longer = count_phrases(docs, 3, longest, least, ranges, pairs_kept=flags(pairs)).checkpoint()
    return words.union(pairs).union(longer)


def score(counted: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` of every phrase of several words, by its weakest cut."""
    words, first = F.split("phrase", " "), F.col("k")
    cuts = (counted.filter("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "k", F.explode(F.create_map(
                F.lit("l"), F.array_join(F.slice(words, 1, first), " "),
                F.lit("r"), F.array_join(F.slice(words, first + 1, F.col("size")), " "))).alias("side", "part")))
    parts = counted.filter("size > 0").select("lang", F.col("phrase").alias("part"), "n")
    side = lambda name: F.max(F.when(F.col("side") == name, F.col("n"))).alias(name)
    exact = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    return (attach(cuts.checkpoint(), parts, ["lang", "part"])
            .groupBy("lang", "phrase", "a", "k").agg(side("l"), side("r")).withColumn("score", exact)
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def nested(counted: DataFrame, percent: int = NESTED_PERCENT) -> DataFrame:
    """``(lang, phrase)`` of phrases that mostly occur inside one longer phrase."""
    words = F.split("phrase", " ")
    inner = (counted.filter("size > 2").withColumn("long", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("long") + 1)))
             .groupBy("lang", F.array_join(F.slice(words, F.col("at"), F.col("long")), " ").alias("phrase"))
             .agg(F.max("n").alias("longer")))
    held = F.expr(f"CAST(longer AS DECIMAL(20, 0)) * 100 >= CAST(n AS DECIMAL(20, 0)) * {percent}")
    return counted.join(inner, ["lang", "phrase"]).filter(held).select("lang", "phrase")


def top_phrases(scored: DataFrame, top: int = TOP) -> DataFrame:
    """The best phrases of each language with their ``rank``.

    Each of many groups of a language is cut to ``top`` first, so no task sorts a whole one.
    """
    best = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(256))
    near = F.row_number().over(Window.partitionBy("lang", group).orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    return (scored.withColumn("_near", near).filter(F.col("_near") <= top).drop("_near")
            .withColumn("rank", rank).filter(F.col("rank") <= top))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words most belong together, with the counts behind them."""
    counted = phrase_counts(read_table(spark, folder, "documents"))
    scored = score(counted).join(nested(counted), ["lang", "phrase"], "left_anti")
    total = counted.filter("size = 0").select("lang", "n")
    return top_phrases(scored).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
