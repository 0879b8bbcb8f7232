"""Exact Jaccard join on word shingles, and the groups that its links form.

1. Each text becomes a sorted set of 64-bit shingle hashes. Equal sets count as one member.
2. Candidates: sets that may link differ in at most d shingles. Cut into more than d parts by
   hash, linked sets agree on a whole part, so members that share a part's signature are
   chained into blocks. Linked sets share many parts; a set that shares fewer has no link and
   stays out, as texts do that only have common passages in common.
3. In each block a T-occurrence search finds every link. A member's inverted lists are ordered
   by length; the short ones are merged with a heap, which leaves few candidates, and the long
   ones are only probed by binary search (DivideSkip). Members already connected are skipped.
   Large blocks are split into tiles that meet pairwise in separate tasks.
4. Connected components join the links of all blocks.

Only A to Z are lower-cased. A text with fewer words than a shingle has one shingle, the whole
sequence. Null and blank texts have none and link with nothing. Rows with equal ids stay apart
rows with the same result. Links are exact but for collisions of 64-bit hashes.
"""

from __future__ import annotations

import heapq
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitefeatures.llm.corpus import read_table
from sitefeatures.operators.network import connected_components
from sitefeatures.session import ensure_checkpoint_dir

TILE_SHINGLES = 3_000_000   # shingles of one tile of a block, about
BROADCAST_ROWS = 500_000    # candidate ids, of 24 bytes each, that may be broadcast
SKIP = 0.001                # weight of list length in the number of lists to probe
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of the words seen so far by a task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = (text or "").encode().lower().split()
    h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(size, len(h))
    if not width:
        return h
    total = np.zeros(len(h) - width + 1, np.uint64)
    for i in range(width):
        total = total * MIX + h[i:len(h) - width + 1 + i]
    return np.unique(_mixed(total + np.uint64(width)))


def bands(largest: int, percent: int) -> list[int]:
    """First sizes of size bands; linked sets lie in the same band or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(100 * edges[-1] // percent + 1)
    return edges


def signatures(h: np.ndarray, percent: int) -> tuple[int, np.ndarray, np.ndarray, int, int]:
    """A sorted set's size band, and hashes of its parts for that band and the one below.

    The last two values say how many hashes of each band a linked set shares at least.

    Any two different sets that link share a hash, in the band of the smaller one.

    The smaller set's band fixes how many shingles a linked pair may differ in, and with it
    the number of parts. With ``spare`` more parts than needed, a pair agrees on more than
    ``spare`` of them, hence on one that is not empty unless both sets have more empty parts
    than that; such sets add the smallest hashes of which linked sets share at least one.
    """
    edges = bands(len(h), percent)
    own = len(edges) - 2
    out: list[np.ndarray] = []
    needed = [1, 1]
    for side, band in enumerate((own, own - 1)):
        out.append(h[:0])
        if band < 0:
            continue
        small = 100 * edges[band] // percent
        differ = (small + 100 * small // percent) * (100 - percent) // (100 + percent)
        if not differ:
            continue
        spare = 1 + differ // 8
        parts = differ + 1 + spare
        part = ((h >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        sums = np.add.reduceat(_mixed(h), starts)
        name = np.uint64(xxhash.xxh3_64_intdigest(f"{band}".encode()))
        needed[side] = max(1, spare + 1 - (parts - len(starts)))
        out[-1] = _mixed(sums + part[starts] * MIX + name)
        if parts - len(starts) > spare:
            prefix = len(h) - -(-percent * len(h) // 100) + 1
            out[-1] = np.concatenate([out[-1], _mixed(h[:prefix] ^ name)])
    return own, out[0], out[1], *needed


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate(rows).view(np.int64) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(ends, pa.array(values))


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row the number of shingles, a 128-bit name of their set, and its signatures."""
    def run(batches):
        known = WordHashes()
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = [shingles(t.as_py(), size, known) for t in batch.column(1)]
            ids = batch.column(0).cast(pa.int64())
            names = [divmod(xxhash.xxh3_128_intdigest(h.tobytes()), 2**64) if len(h) else (i.as_py() or 0, 0)
                     for h, i in zip(sets, ids)]
            high, low = (np.array([n[k] % 2**64 for n in names], np.uint64).view(np.int64) for k in (0, 1))
            band, own, below, need, need_below = zip(*[signatures(h, percent) for h in sets])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(h) for h in sets], pa.int64()), pa.array(high), pa.array(low),
                 pa.array(band, pa.int32()), _lists(own), _lists(below),
                 pa.array(need, pa.int32()), pa.array(need_below, pa.int32())],
                ["doc_id", "n_shingles", "high", "low", "band", "own", "below", "need", "need_below"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, high long, low long, band int, own array<long>, "
             "below array<long>, need int, need_below int")


class Links:
    """Groups of members that links connect."""

    def __init__(self, count: int):
        self.parent = list(range(count))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)


class InvertedLists:
    """For every shingle, the ascending numbers of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.ends = np.cumsum([0, *map(len, sets)])
        shingle = np.concatenate(sets)
        order = np.argsort(shingle, kind="stable")
        self.members = np.repeat(np.arange(len(sets)), np.diff(self.ends))[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        ordered = shingle[order]
        opens = np.r_[True, ordered[1:] != ordered[:-1]]
        self.start = np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))

    def before(self, own: int) -> list[np.ndarray]:
        """The lists of one set's shingles, shortest first, up to the sets before it."""
        at = self.place[self.ends[own]:self.ends[own + 1]]
        start = self.start[at]
        used = np.flatnonzero(at > start)
        used = used[np.argsort((at - start)[used], kind="stable")]
        return [self.members[a:b] for a, b in zip(start[used].tolist(), at[used].tolist())]


def merge_short(lists: list[np.ndarray], needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Members on at least ``needed`` lists with their counts, most frequent first."""
    runs = ((member, sum(1 for _ in run))
            for member, run in groupby(heapq.merge(*[x.tolist() for x in lists])))
    found = np.array([r for r in runs if r[1] >= needed], np.int64).reshape(-1, 2)
    found = found[np.argsort(-found[:, 1], kind="stable")]
    return found[:, 0], found[:, 1]


def probe_long(lists: list[np.ndarray], members: np.ndarray, counts: np.ndarray,
               needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Add each member's occurrences on long lists; members that cannot reach ``needed`` go."""
    for left, entries in zip(range(len(lists), 0, -1), lists):
        alive = counts + left >= needed
        if not alive.all():
            members, counts = members[alive], counts[alive]
        if not len(members):
            break
        at = np.minimum(np.searchsorted(entries, members), len(entries) - 1)
        counts = counts + (entries[at] == members)
    return members[counts >= needed], counts[counts >= needed]


def find_links(sets: list[np.ndarray], percent: int) -> Links:
    """Connect all sets with ``100 * shared >= percent * union``; smaller sets come first."""
    links, index = Links(len(sets)), InvertedLists(sets)
    sizes = np.diff(index.ends)
    for own, size in enumerate(sizes.tolist()):
        needed = -(-percent * size // 100)
        lists = index.before(own)
        if len(lists) < needed:
            continue
        skipped = min(needed - 1, int(needed / (SKIP * np.log2(len(lists[-1]) + 1) + 1)))
        short, long = lists[:len(lists) - skipped], lists[len(lists) - skipped:]
        members, counts = merge_short(short, needed - skipped)
        step = 16
        while len(members):
            near, shared = probe_long(long, members[:step], counts[:step], needed)
            linked = near[100 * shared >= percent * (size + sizes[near] - shared)]
            for other in linked.tolist():
                links.join(own, other)
            members, counts, step = members[step:], counts[step:], step * 4
            if len(linked) and len(members):
                root = links.root(own)
                apart = np.array([links.root(m) != root for m in members.tolist()])
                members, counts = members[apart], counts[apart]
    return links


def _block_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """``(src, dst)`` edges that connect the linked members of every block."""
    totals = members.groupBy("block").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("tiles"))
    tiled = (members.join(totals, "block")
             .select("doc_id", "block", "tiles", F.pmod(F.xxhash64("doc_id"), "tiles").alias("tile")))
    tiled = tiled.checkpoint()
    if tiled.count() <= BROADCAST_ROWS:
        tiled = F.broadcast(tiled)

    def read(batches):
        known = WordHashes()
        for batch in batches:
            sets = _lists([shingles(t.as_py(), size, known) for t in batch.column("text")])
            kept = [batch.column(c) for c in ("doc_id", "block", "tiles", "tile")]
            yield pa.RecordBatch.from_arrays([*kept, sets], ["doc_id", "block", "tiles", "tile", "h"])

    def link(table: pa.Table) -> pa.Table:
        values = table.column("h").combine_chunks()
        ends, flat = values.offsets.to_numpy(), values.values.to_numpy()
        sets = [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]
        ids = table.column("doc_id").to_numpy()
        order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), ids[i]))
        links = find_links([sets[i] for i in order], percent)
        pairs = [(ids[order[i]], ids[order[links.root(i)]]) for i in range(len(order)) if links.root(i) != i]
        return pa.table({"src": pa.array([p[0] for p in pairs], pa.int64()),
                         "dst": pa.array([p[1] for p in pairs], pa.int64())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(tiled, "doc_id")
    sets = texts.mapInArrow(read, "doc_id long, block long, tiles long, tile long, h array<long>")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    pairs = sets.withColumn("other", other).select(
        "doc_id", "block", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "h")
    return pairs.groupBy("block", "a", "b").applyInArrow(link, "src long, dst long")


def _shared_parts(sides: DataFrame) -> DataFrame:
    """``(node, part)`` of parts on several nodes, for nodes that share enough to have a link."""
    signed = sides.select("node", F.explode("parts").alias("part"))
    met = _chain(signed, "part")
    both = F.explode(F.array("src", "dst")).alias("node")
    shared = met.select("part", both).distinct().checkpoint()
    needs = sides.groupBy("node").agg(F.min("need").alias("need"))
    enough = shared.groupBy("node").count().join(needs, "node").filter("count >= need")
    return shared.join(enough.select("node"), "node")


def _chain(shared: DataFrame, *keep: str) -> DataFrame:
    """``(src, dst)``: every node of a part with the part's first node."""
    first = F.expr("first(node) OVER (PARTITION BY part ORDER BY node)")
    return shared.select(F.col("node").alias("src"), first.alias("dst"), *keep).filter("src != dst")


def link_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the smallest id that links lead to from each row."""
    ensure_checkpoint_dir(docs.sparkSession)
    sets = shingle_sets(docs, size, percent).checkpoint()
    name = ["n_shingles", "high", "low"]
    members = sets.groupBy(*name, "band").agg(F.min("doc_id").alias("member"))
    # A set is one node in its own band and one in the band below, so blocks stay inside a band.
    sides = sets.select("low", F.explode(F.array(
        F.struct("band", F.col("own").alias("parts"), "need"),
        F.struct((F.col("band") - 1).alias("band"), F.col("below").alias("parts"),
                 F.col("need_below").alias("need")))).alias("side"))
    sides = sides.select(F.xxhash64("low", "side.band").alias("node"), "side.parts", "side.need")
    edges = _chain(_shared_parts(sides)).distinct().checkpoint()
    nodes = edges.select(F.col("src").alias("node_id")).union(edges.select("dst")).distinct()
    blocks = connected_components(nodes, edges).withColumnRenamed("component_id", "block")
    sides = members.select(F.col("member").alias("doc_id"), "n_shingles", "low",
                           F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("band"))
    in_blocks = (sides.withColumn("node_id", F.xxhash64("low", "band")).join(blocks, "node_id")
                 .select("doc_id", "n_shingles", "block"))
    links = _block_links(docs, in_blocks, size, percent).distinct().checkpoint()
    linked = links.select(F.col("src").alias("node_id")).union(links.select("dst")).distinct()
    groups = connected_components(linked, links)
    members = (members.join(groups, members.member == groups.node_id, "left")
               .select(*name, F.coalesce("component_id", "member").alias("component_id")))
    return sets.select("doc_id", *name).join(members, name).select("doc_id", "n_shingles", "component_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles, link by link."""
    return link_groups(read_table(spark, folder, "documents"), size=4, percent=85)


def keep_first_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group, one with the smallest id, with all its columns.

    Rows are told apart by id and text, so ids may be null (they come last) or shared by
    different texts. Of a row that is repeated one stays. Texts without words have no copies
    and all stay.
    """
    key = F.xxhash64("doc_id", "text")
    groups = (link_groups(docs.select(key.alias("doc_id"), "text"), size, percent)
              .groupBy(F.col("doc_id").alias("_key"))
              .agg(F.first("component_id").alias("group"), (F.first("n_shingles") == 0).alias("_blank")))
    ids = docs.select(key.alias("_key"), "doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    first = (groups.join(ids, "_key").groupBy("group")
             .agg(F.min_by(F.struct("_key", "_blank"), order).alias("row")).select("row.*"))
    again = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    # Documents travel in one column, so theirs may have any names.
    packed = docs.select(key.alias("_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    return (packed.join(first, "_key").withColumn("_again", again)
            .filter("_blank OR _again = 1").select("_row.*"))
