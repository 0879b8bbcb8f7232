"""Vector codes against a search through all entries."""

from collections import Counter

import hashlib
import numpy as np

from sitefeatures.llm import vector_codes as V

TABLE = "vec_id long, embedding array<float>, label int, codes string, v int"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    vectors = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int).reshape(len(rows), parts, -1)
    book = vectors[:entries].transpose(1, 0, 2).copy()

    def nearest():
        apart = ((vectors[:, :, None] - book) ** 2).sum(3)
        return apart.argmin(2), apart.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = nearest()
        for p, e in np.ndindex(book.shape[:2]):
            own = vectors[codes[:, p] == e, p]
            if len(own):
                book[p, e] = own.sum(0) // len(own)
    codes, errors = nearest()
    label = Counter()
    for row, error in zip(rows, errors.tolist()):
        label[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    return sorted((r[0], bytes(c.tolist()).hex(), e, label[r[2]], digest)
                  for r, c, e in zip(rows, codes, errors.tolist()))


def test_codes_equal_full_search(spark, tmp_path):
    rng = np.random.default_rng(3)
    # Made up for the test: coarse values so that ties are common, copies, and unusable rows.
    vectors = (rng.integers(-3, 4, (700, 32)) / 256).tolist()
    rows = [(i - 5, v, None if i % 7 == 0 else i % 3, "x", 1) for i, v in enumerate(vectors)]
    rows += [rows[80]] * 30 + [(900, None, 1, "x", 1), (901, [], 1, "x", 1), (902, [None] * 32, 1, "x", 1),
                              (903, [float("nan")] * 32, 1, "x", 1), (904, [float("-inf")] * 32, 1, "x", 1)]
    spark.createDataFrame(rows, TABLE).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = sorted(tuple(r) for r in V.vector_codes(spark, str(tmp_path)).collect())
    assert got == plain_codes(rows)


def test_whole_table_equals_full_search(spark, small):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    assert sorted(tuple(r) for r in V.vector_codes(spark, small).collect()) == plain_codes(rows)


def test_rings_find_what_a_full_search_finds():
    rng = np.random.default_rng(5)
    parts = rng.integers(-40, 40, (3000, 4, 3))
    book = parts[:20].transpose(1, 0, 2).copy()
    start = V.search_all(parts, book)
    moved = book + rng.integers(-6, 7, book.shape)
    reach = np.zeros(book.shape[:2], int)
    for p in range(4):
        np.maximum.at(reach[p], start[:, p], np.ceil(np.sqrt(V.distances(parts, start, moved)[:, p])).astype(int))
    balls = V.make_balls(moved, reach)
    assert (V.search_rings(parts, start, balls) == V.search_all(parts, moved)).all()
    assert min(map(len, balls.near)) < 20


def test_empty_tables_and_uneven_lengths(spark):
    empty, _ = V.compress(spark.createDataFrame([], TABLE), "vec_id", "embedding", "label")
    assert empty.collect() == []
    rows = [(1, [1.0, 2.0, 3.0], 1, "x", 1), (2, [4.0, 5.0, 6.0], 1, "x", 1), (3, [1.0], 1, "x", 1)]
    coded, book = V.compress(spark.createDataFrame(rows, TABLE), "vec_id", "embedding", "label", parts=2)
    assert sorted((r.key, bytes(r.codes), r.error) for r in coded.collect()) == [(1, b"\0\0", 0), (2, b"\1\1", 0)]
    assert book[1].tolist() == [[768, 0], [1536, 0]]
