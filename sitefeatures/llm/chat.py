"""Chat formatting of conversations whose messages are lists of typed parts.

A visitor turns the parts of a message into what the prompt shows: neighbouring texts are
joined and escaped as one, so no control string can hide in the seam between two; an image,
audio clip or document becomes a placeholder, and its reference and the tokens it will expand
to are recorded in order. Each turn becomes

    <|turn|>role<|text|>body<|end|>

Any control string inside a role or a text, whether of this template or of other common
chat formats, gets a backslash after its first character, so no reader or tokenizer takes
user text for markup. Strings already escaped get one more, which makes it reversible.

The result has one row per turn, so a conversation of any length never has to fit into one
row; its pieces in order are the formatted conversation. Null texts and roles count as
empty. Turns are ordered by number, nulls first, then role and text; repeated rows stay.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL = r"\|[a-z0-9_]+\|>|/?s>|/?INST\]|</?SYS>>|(?:start|end)_of_turn>"
PART = "struct<kind:string,text:string,ref:string,size:bigint>"

# Tokens that one image tile, one second of audio and one document page expand to.
EXPANSION = {"image": 576, "audio": 25, "document": 1024}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


class PartVisitor:
    """What the parts of a message show in the prompt, and the tokens they expand to."""

    def __init__(self, expansion: dict[str, int] = EXPANSION):
        self.expansion = expansion

    def shown(self, parts: Column) -> Column:
        """Placeholders for attachments, escaped text for everything between them."""
        # Every run of texts ends at an attachment or behind the last part.
        ends = F.filter(F.sequence(F.lit(0), F.size(parts)), lambda i: (i == F.size(parts))
                        | F.get(parts, i)["kind"].isin(list(self.expansion)))

        def runs(ends: Column) -> Column:
            def run(end: Column, n: Column) -> Column:
                start = F.coalesce(F.get(ends, n - 1) + 1, F.lit(0))
                texts = F.transform(F.slice(parts, start + 1, end - start), lambda p: p["text"])
                mark = F.concat(F.lit("<|"), F.get(parts, end)["kind"], F.lit("|>"))
                return F.concat(escape(F.array_join(texts, "")), F.coalesce(mark, F.lit("")))
            return F.array_join(F.transform(ends, run), "")
        # As a lambda's argument the ends are found once, not again for every run.
        return F.get(F.transform(F.array(ends), runs), F.lit(0))

    def attachment(self, part: Column) -> Column:
        """Reference and expanded tokens; a part without a size counts as one unit."""
        rate = F.coalesce(*[F.when(part["kind"] == k, F.lit(n)) for k, n in self.expansion.items()])
        size = F.coalesce(part["size"], F.lit(1))
        return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                        (rate * size).cast("long").alias("tokens"))

    def visit(self, parts: Column) -> tuple[Column, Column]:
        """The body of a message and its attachments, both in the order of the parts."""
        held = F.filter(parts, lambda p: p["kind"].isin(list(self.expansion)))
        return self.shown(parts), F.transform(held, self.attachment)


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a message."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("size"))).cast(f"array<{PART}>")


def format_turns(messages: DataFrame, visitor: PartVisitor | None = None,
                 trained_role: str = "assistant") -> DataFrame:
    """Format ``(conv_id, turn, role, parts)``.

    ``loss_start`` and ``loss_length`` give the code points of ``formatted`` that a model is
    trained on: the body of every turn of ``trained_role``, without the markup around it.
    """
    body, attachments = (visitor or PartVisitor()).visit(
        F.coalesce("parts", F.array().cast(f"array<{PART}>")))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    trained = F.coalesce(F.col("role") == trained_role, F.lit(False))
    return (messages.select("conv_id", "turn", head.alias("_head"), body.alias("_body"),
                            attachments.alias("attachments"), trained.alias("_trained"))
            .select("conv_id", "turn", F.concat("_head", "_body", F.lit(END)).alias("formatted"),
                    "attachments", F.length("_head").alias("loss_start"),
                    F.when(F.col("_trained"), F.length("_body")).otherwise(0).alias("loss_length")))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read role, text and trained text back from formatted turns."""
    whole = F.col("formatted")
    gap = F.locate(TEXT, whole)
    return formatted.select(
        "conv_id", "turn",
        unescape(whole.substr(F.lit(len(TURN) + 1), gap - len(TURN) - 1)).alias("role"),
        unescape(whole.substr(gap + len(TEXT), F.length(whole) - gap - len(TEXT) - len(END) + 1))
        .alias("text"),
        unescape(whole.substr(F.col("loss_start") + 1, F.col("loss_length"))).alias("loss_text"),
        F.length(whole).cast("long").alias("formatted_chars"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation: turns, and digests of what reads back from its formatted turns.

    Turns stream through in order, so a conversation of any length takes constant memory.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        current = turns = None

        def row():
            return [current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

        def batch(rows):
            values = [list(v) for v in zip(*rows)] or [[] for _ in columns]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(values, kinds)], columns)

        for part in batches:
            done = []
            for conv, role, text, trained, size in zip(*[part.column(c).to_pylist() for c in (
                    "conv_id", "role", "text", "loss_text", "formatted_chars")]):
                if turns is None or conv != current:
                    if turns is not None:
                        done.append(row())
                    current, n, loss_chars, chars = conv, 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(trained.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(trained), chars + size
            yield batch(done)
        if turns is not None:
            yield batch([row()])

    ordered = (read_turns(formatted).withColumn("conv_id", F.col("conv_id").cast("long"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
             "loss_sha256 string, formatted_chars long")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations ``(conv_id, turn, role, text)`` and digest the result."""
    messages = conversations.select("conv_id", "turn", "role",
                                    text_parts(F.col("text")).alias("parts"))
    return conversation_digests(format_turns(messages))
