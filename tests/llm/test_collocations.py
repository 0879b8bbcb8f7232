"""Collocations against plain counting."""

import re
from collections import Counter, defaultdict

import pytest

from sitefeatures.llm import collocations as C

DOC = "text string, lang string, phrase string, n long"
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def plain_counts(rows, longest=4):
    counts = defaultdict(Counter)
    for text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i:i + n])] += 1
    return counts


def plain_collocations(rows, least=30, top=2000):
    found = []
    for lang, f in plain_counts(rows).items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + n] for p, a in long.items() for n in range(2, len(p))
                 for i in range(len(p) - n + 1) if 100 * a >= 80 * f[p[i:i + n]]}
        scored = []
        for p in long.keys() - inner:
            cuts = [(2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            value, k = min(cuts)
            scored.append((-value, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, f[()], -value)
                  for i, (value, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: overlaps, ties, repeats, nulls, other scripts and separators.
    return [("New York City! New york city, NEW YORK", "en", "x", 1)] * 40 + [
        ("ha " * 200, "en", None, None), ("É é É\té " * 50, None, "x", 1), ("a\x0bb a b. b a\ra b " * 60, "fr", "x", 1),
        (None, "en", "x", 1), ("", "en", "x", 1), (" \n\t.", "de", "x", 1), ("中 文 中 文 中 文 " * 40, "und", "x", 1)]


def test_collocations_equal_plain_counting(spark, rows, tmp_path):
    spark.createDataFrame(rows, DOC).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in C.collocations(spark, str(tmp_path)).collect())
    assert got == plain_collocations(rows) and len(got) > 5


def test_whole_table_equals_plain_counting(spark, small):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in C.collocations(spark, small).collect()) == plain_collocations(docs)


def test_no_documents_give_no_phrases(spark, tmp_path):
    spark.createDataFrame([], DOC).write.parquet(str(tmp_path / "documents.parquet"))
    assert C.collocations(spark, str(tmp_path)).collect() == []


def test_scores_of_counts_beyond_64_bits(spark):
    many = 4 * 10**15
    counts = [("en", "a b", 2, many), ("en", "a", 1, many), ("en", "b", 1, many + 1)]
    row = C.score(spark.createDataFrame(counts, "lang string, phrase string, size int, n long")).first()
    assert (row.score, row.l, row.r) == (2000000 * many // (2 * many + 1), many, many + 1)


def test_united_parts_equal_the_whole():
    text = "the cat. the cat sat on the mat the cat"
    whole = C.count("en", text.encode())
    steps = C.unite([C.count("en", part.encode()) for part in ("the cat", "the cat sat on the mat the cat")])
    ranges = [steps.restrict([own == r for own in steps.owners(5)]) for r in range(5)]

    def spelled(automaton):
        _, texts = automaton.phrases()
        return {t: w for level, ts in zip(automaton.levels, texts)
                for t, w in zip(ts.to_pylist(), level.weight.tolist()) if w}

    assert spelled(whole) == spelled(steps) == spelled(C.unite(ranges))
    assert spelled(whole)["the cat"] == 3


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(C, "STEP_BYTES", 50)
    texts = ["one two. " * 30, "no gap " * 20, None, "end"]
    steps = list(C._steps(texts))
    assert len(steps) > 5
    parts = C.unite([C.count("en", s) for s in steps])
    whole = C.count("en", "\n".join(t or "" for t in texts).encode())
    assert [level.weight.sum() for level in parts.levels] == [level.weight.sum() for level in whole.levels]
