"""Quality rules: a table of thresholds compiled into DataFrame expressions.

Every rule bounds one ratio of a text: symbols, stop words, word length, repeated
lines. The rules and the measures they need become a few projections over the text
column, all built-in functions, so nothing leaves the JVM and nothing is shuffled.

Null and empty texts have no words and are rejected by the length rule. Repeated
documents get equal verdicts. Stop words only count against texts in a language that has a
list: those whose ``lang`` names another one are spared that rule. Columns other than the text are carried along untouched
by ``keep_good`` and ignored by ``measure``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.llm.corpus import GAP, WORD_CHAR, read_table, words_of

SYMBOLS = "[#*$%&|<>]+"

# The most frequent function words of the languages a corpus is expected in.
STOP_WORDS = {
    "en": "the of and to a in is that for it was on with as be are by this at or from an",
    "fr": "de la le et les des en un une du que est pour qui dans par sur au avec ne",
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als es",
    "es": "de la que el en y a los del se las por un para con no una su al lo es",
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= measure <= high``; a missing bound is open."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("symbol_ratio", high=0.02),
    Rule("stop_word_ratio", low=0.06),
    Rule("shouting_ratio", high=0.05),
    Rule("mean_word_length", low=2.0, high=14.0),
    Rule("duplicate_line_ratio", high=0.5),
)

# What each measure of the threshold table is, over the counts made by ``measure``.
RATIOS = {
    "symbol_ratio": ("n_symbols", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "shouting_ratio": ("n_shouts", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
}


def has_stop_words(docs: DataFrame) -> Column:
    """Whether a text's language has a list; texts without a named language count as if so."""
    if "lang" not in docs.columns:
        return F.lit(True)
    language = F.lower(F.regexp_extract("lang", "^[A-Za-z]*", 0))
    return F.coalesce(language.isin("", *STOP_WORDS), F.lit(True))


def compile_rules(rules: tuple[Rule, ...] = RULES, listed: Column | None = None) -> Column:
    """One boolean column that holds if every rule does; a ratio over zero counts as 0.

    Where ``listed`` is false, stop words are not judged.
    """
    def passes(rule: Rule) -> Column:
        part, whole = (F.col(name) for name in RATIOS[rule.measure])
        ratio = F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
        bounds = [ratio >= rule.low] if rule.low is not None else []
        bounds += [ratio <= rule.high] if rule.high is not None else []
        held = reduce(Column.__and__, bounds, F.lit(True))
        return held if listed is None or rule.measure != "stop_word_ratio" else held | ~listed
    return reduce(Column.__and__, map(passes, rules), F.lit(True))


def _covered_words(windows: Column) -> Column:
    """Words covered by 3-word windows that start at the given ascending positions."""
    zero = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total"))
    return F.aggregate(
        windows, zero,
        lambda a, p: F.struct(p.alias("last"),
                              (a["total"] + F.least(F.lit(3), p - a["last"])).alias("total")),
        lambda a: a["total"])


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts per document: words, their characters, symbols, stop words, lines, repeats.

    A repeated 3-word window is found by sorting the windows' 64-bit hashes and comparing
    neighbours, so time stays near linear in the length of a text. Two different windows of
    one text with equal hashes would count as repeated; for a million words the chance of
    that is below one in ten million.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD_CHAR))

    def without(pattern: str) -> Column:
        return (F.length(body) - F.length(F.regexp_replace(body, pattern, ""))).cast("long")

    counted = docs.select(
        *keep, words_of(body).alias("_words"), lines.alias("_lines"),
        F.length(F.regexp_replace(body, GAP, "")).cast("long").alias("word_chars"),
        without(SYMBOLS).alias("n_symbols"), without("!+").alias("n_shouts"))
    stop_words = sorted({w for words in STOP_WORDS.values() for w in words.split()})
    w, s = F.col("_words"), F.col("_windows")
    windows = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"),
                           i.alias("at")))
    hashed = counted.select(
        *keep, "word_chars", "n_symbols", "n_shouts",
        F.size(w).cast("long").alias("n_words"),
        F.size(F.filter(w, lambda x: x.isin(stop_words))).cast("long").alias("n_stop_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(w) >= 3, F.sort_array(windows)).otherwise(F.array().cast(
            "array<struct<h:bigint,at:int>>")).alias("_windows"))
    twice = F.filter(s, lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)))
    starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
    # The row number is never negative. It keeps the optimiser from copying these expressions
    # below a later filter, where they would be evaluated again for every word.
    repeated = F.when(F.monotonically_increasing_id() >= 0, _covered_words(starts).cast("long"))
    return hashed.select(
        *[c for c in hashed.columns if c != "_windows"], repeated.alias("n_repeat_words"))


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES, listed: Column | None = None) -> DataFrame:
    """Add ``base_failed`` (too short or mostly repeated) and ``kept``."""
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(rules, listed)))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", has_stop_words(docs).alias("_listed"))
    return judge(measure(docs, keep=("doc_id", "_listed")), listed=F.col("_listed")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_lines")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with all their columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    rows = docs.select(row, "text", has_stop_words(docs).alias("_listed"))
    judged = judge(measure(rows, keep=("_row", "_listed")), rules, F.col("_listed"))
    return judged.filter("kept").select("_row.*")
