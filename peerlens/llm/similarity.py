"""Joins documents whose word n-gram sets have a high Jaccard similarity, through signature trees.

1. Documents with equal sets count as one from here on, found by a hash of the set.
2. MinHash bands bring documents together that may be similar: those that share any band, directly or through
   others, form a candidate group. At the default 45 bands of 6, a pair at similarity 0.85 shares no band with a
   chance of 6e-10; most documents share none and need no further work.
3. A group's sets meet in blocks of bounded size. Over each block stands a signature tree: a node holds the
   OR-combined bitmaps and the size range of the sets below it. Two copies of the tree are walked together, and a
   pair of nodes is left out when the largest overlap that its bitmaps and sizes allow is too small, or when all
   its documents are linked already. The sets of the pairs that remain are compared exactly.
4. A group of more than one block is dealt into new blocks a few times, which joins large clusters. Then only
   documents of different clusters may still link; their blocks meet pair by pair.

The result is each document's component: the smallest id that links reach. All copies and links within a cluster
would be its size squared, so they are never listed.

Null and empty texts, and texts of white space, have no shingles and link with nothing: they are components of
their own. Ids are whole numbers. Documents without an id link only as exact copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.text import U64, WHITE_SPACE, by_size, byte_values, hash_words, mixed, shingles
from peerlens.operators.graph import membership_components
from peerlens.session import checkpoint_root
from peerlens.sources.tables import table_path

BANDS, BAND_ROWS = 45, 6
#: Bytes of shingle hashes in a block. A larger set has a block of its own.
BLOCK_BYTES = 8 << 20
DEALS = 3
#: Two nodes of this level have up to 64 sets each, whose bitmaps are compared at once.
LEAF_LEVEL = 6
CHUNK_BYTES = 4 << 20
#: Rows of two or three numbers that are sent to all tasks at once; they pass through the driver's memory.
BROADCAST_ROWS = 200_000


def distinct_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and their bounds."""
    keys, ends = shingles(*hash_words(texts, byte_values(WHITE_SPACE)), n)
    sets = [np.unique(keys[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    return np.concatenate([np.empty(0, U64), *sets]), np.cumsum([0, *map(len, sets)])


def minhash(keys: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """Per set (they begin at ``starts``, none is empty) the least value of ``count`` hash functions."""
    random = np.random.default_rng(1)
    low, high = keys.astype(np.uint32), (keys >> U64(32)).astype(np.uint32)
    out = np.empty((len(starts), count), np.uint32)
    for k, (a, b) in enumerate(random.integers(0, 1 << 31, (count, 2), np.uint32) * np.uint32(2) + np.uint32(1)):
        x = low * a
        x ^= x >> np.uint32(15)
        x += high * b
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        out[:, k] = np.minimum.reduceat(x, starts)
    return out


def _signatures(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_size(batch, "text", CHUNK_BYTES):
            keys, ends = distinct_shingles(part.column("text"), n)
            full = np.flatnonzero(np.diff(ends))
            whole, bands = set_hashes(keys, ends), [None] * part.num_rows
            if len(full):
                least = minhash(keys, ends[full], BANDS * BAND_ROWS).astype(U64)
                joined = np.zeros((len(full), BANDS), U64) + np.arange(BANDS, dtype=U64)
                for k in range(BAND_ROWS):
                    joined = mixed(joined * U64(0x9E3779B97F4A7C15) + least[:, k::BAND_ROWS])
                for i, row in zip(full, joined.view(np.int64)):
                    bands[i] = row
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(ends)), pa.array(whole), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set", "bands"])


def set_hashes(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for each set; 0 for empty sets."""
    out, full = np.zeros(len(ends) - 1, np.int64), np.flatnonzero(np.diff(ends))
    if len(full):
        out[full] = mixed(np.add.reduceat(mixed(keys + U64(1)), ends[full])).view(np.int64)
    return out


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_size(batch, "text", CHUNK_BYTES):
            keys, ends = distinct_shingles(part.column("text"), n)
            # A repeated id may also stand on another text.
            right = np.flatnonzero(set_hashes(keys, ends) == part.column("set").to_numpy())
            shared = pa.array([keys[ends[i] : ends[i + 1]].tobytes() for i in right], pa.binary())
            rows = part.select(["set", "candidates"]).take(pa.array(right))
            yield pa.RecordBatch.from_arrays([*rows.columns, shared], ["set", "candidates", "shingles"])


class SignatureTree:
    """A binary tree over token sets: each node has its sets' OR-combined bitmaps and range of sizes."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(x) for x in sets])
        bits = 1 << min(16, max(8, int(4 * sizes.max() - 1).bit_length()))
        maps = np.zeros((len(sets), bits), bool)
        for row, keys in zip(maps, sets):
            row[(keys % U64(bits)).astype(np.int64)] = True
        # Tokens beyond the first that a set has on the same bit are hidden in its bitmap.
        self.levels = [(np.packbits(maps, axis=1).view(U64), sizes, sizes, sizes - maps.sum(1))]
        while len(self.levels[-1][0]) > 1:
            nodes, least, most, hidden = self.levels[-1]
            pairs = np.arange(0, len(nodes), 2)
            self.levels.append((np.bitwise_or.reduceat(nodes, pairs), np.minimum.reduceat(least, pairs),
                                np.maximum.reduceat(most, pairs), np.maximum.reduceat(hidden, pairs)))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """For each node of ``a`` and each of ``b``, whether some sets below them can overlap enough."""
        nodes, least, most, hidden = self.levels[level]
        common = np.minimum.outer(hidden[a], hidden[b])
        for one, two in zip(nodes[a].T, nodes[b].T):
            common += np.bitwise_count(one[:, None] & two)
        common = np.minimum(common, np.minimum.outer(most[a], most[b]))
        return (100 + percent) * common >= percent * (np.maximum(least[a][:, None], common) + np.maximum(least[b], common))


def link_sets(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Labels that are equal for sets joined by links, or by equal labels before."""
    order = np.lexsort(([len(x) for x in sets], [x[0] for x in sets]))  # similar sets mostly begin alike
    sets, tree = [sets[i] for i in order], SignatureTree([sets[i] for i in order])
    cluster = np.unique(labels[order], return_inverse=True)[1]
    pending = [(len(tree.levels) - 1, 0, 0)]
    while pending:
        level, a, b = pending.pop()
        one, two = np.arange(a << level, min((a + 1) << level, len(sets))), np.arange(b << level, min((b + 1) << level, len(sets)))
        if (cluster[one] == cluster[two[0]]).all() and (cluster[two] == cluster[two[0]]).all():
            continue
        if a != b and not tree.may_link(level, np.array([a]), np.array([b]), percent)[0, 0]:
            continue
        if level > LEAF_LEVEL:
            last = len(tree.levels[level - 1][0])
            pairs = [(level - 1, x, y) for x in (2 * a, 2 * a + 1) for y in (2 * b, 2 * b + 1) if max(x, y) < last and (a != b or x <= y)]
            pending += sorted(pairs, key=lambda p: p[1] == p[2])  # those on the diagonal are taken first
            continue
        may = tree.may_link(0, one, two, percent) & (one[:, None] < two)
        for i, row in zip(one, may):
            for j in two[row & (cluster[two] != cluster[i])]:
                if cluster[i] != cluster[j]:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                        cluster[cluster == cluster[j]] = cluster[i]
    out = np.empty(len(order), np.int64)
    out[order] = cluster
    return out


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Each set of a block with one set of its cluster; only sets of the same ``candidates`` are compared."""
    candidates, labels, own = (table.column(c).to_numpy() for c in ("candidates", "label", "set"))
    sets, linked = [np.frombuffer(x, U64) for x in table.column("shingles").to_pylist()], own.copy()
    order = np.argsort(candidates, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(candidates[order])) + 1):
        if len(group) > 1:
            cluster = link_sets([sets[i] for i in group], labels[group], percent)
            _, first, inverse = np.unique(cluster, return_index=True, return_inverse=True)
            linked[group] = own[group][first][inverse]
    return pa.table({"set": own, "linked": linked})


def _compare(blocks: DataFrame, keys: list[str], percent: int) -> DataFrame:
    return blocks.groupBy(*keys).applyInArrow(lambda table: _linked(table, percent), "set bigint, linked bigint")


def _cut(size: str) -> F.Column:
    return F.ceil(F.col(size) / BLOCK_BYTES).cast("bigint")


def _across_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Compares sets of different clusters within each candidate group, block by block.

    A cluster that fills blocks alone never meets itself again.
    """
    sizes = sets.groupBy("candidates", "label").agg(F.sum("size").alias("bytes"))
    large = F.col("bytes") > BLOCK_BYTES
    rest = sizes.groupBy("candidates").agg(F.sum(F.when(~large, F.col("bytes"))).alias("rest"), F.count("*").alias("clusters")).where("clusters > 1")
    placed = (sets.join(sizes, ["candidates", "label"]).join(rest, "candidates")
              .withColumn("block", F.when(large, F.xxhash64("label", F.pmod(F.xxhash64("set"), _cut("bytes"))))
                          .otherwise(F.pmod(F.xxhash64("label"), _cut("rest"))))
              .withColumn("alone", F.when(large, F.col("label"))))
    blocks = placed.select("candidates", "block", "alone").distinct()
    other = blocks.select("candidates", F.col("block").alias("other"), F.col("alone").alias("other_alone"))
    pairs = (blocks.join(other, "candidates").where("block <= other and not (alone is not null and alone <=> other_alone)")
             .select("candidates", F.array_distinct(F.array("block", "other")).alias("pair")))
    meeting = pairs.select("candidates", F.xxhash64("pair").alias("meeting"), F.explode("pair").alias("block"))
    return _compare(placed.join(meeting, ["candidates", "block"]), ["candidates", "meeting"], percent)


def similar_components(documents: DataFrame, id_column: str = "doc_id", n: int = 4, percent: int = 85) -> DataFrame:
    """Per document its id, ``n_shingles`` and ``component_id``, the least id that links reach from it.

    Two documents link when ``100 * shared shingles >= percent * shingles of either``. A shingle is ``n`` words
    in a row, split at white space, with A-Z in small letters; a shorter text is one shingle.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    signed = texts.mapInArrow(lambda b: _signatures(b, n), "id bigint, n_shingles bigint, set bigint, bands array<bigint>").checkpoint()

    banded = signed.where("n_shingles > 0").select("set", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set").alias("hub"), F.max("set").alias("other")).where("hub != other").select("band", "hub")
    # Each set joins its least hub only, and so do its other hubs; in a large group most sets have the same few.
    hubs = banded.join(shared, "band").groupBy("set").agg(F.collect_set("hub").alias("hubs"))
    members = hubs.select(F.explode(F.array_union(F.array("set"), "hubs")).alias("set"), F.array_min("hubs").alias("hub"))
    candidates = membership_components(members, "set", ["hub"]).withColumnRenamed("component_id", "candidates")

    chosen = signed.where("id is not null").join(candidates, "set").groupBy("set", "candidates").agg(F.min("id").alias("id")).checkpoint()
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    size = F.octet_length("shingles").cast("bigint").alias("size")
    sets = (texts.join(chosen, "id").mapInArrow(lambda b: _sets(b, n), "set bigint, candidates bigint, shingles binary")
            .select("*", size, F.col("set").alias("label")).checkpoint())

    groups = sets.groupBy("candidates").agg(F.sum("size").alias("bytes")).withColumn("blocks", _cut("bytes"))
    bins = (groups.where("blocks = 1").agg(F.sum("bytes")).first()[0] or 0) // BLOCK_BYTES + 1
    dealt = sets.join(groups, "candidates")
    small = dealt.where("blocks = 1").withColumn("block", F.pmod(F.xxhash64("candidates"), F.lit(bins)))
    links = _compare(small, ["block"], percent)
    large = dealt.where("blocks > 1").drop("bytes")
    if not large.isEmpty():
        deals = large.withColumn("deal", F.explode(F.sequence(F.lit(1), F.lit(DEALS)))).withColumn("block", F.pmod(F.xxhash64("set", "deal"), F.col("blocks")))
        near = _compare(deals, ["candidates", "deal", "block"], percent).checkpoint()
        clusters = membership_components(near, "set", ["linked"]).withColumnRenamed("component_id", "label")
        far = _across_clusters(large.drop("label").join(clusters, "set"), percent)
        links = links.union(near).union(far)
    components = membership_components(links, "set", ["linked"])

    least = signed.where("n_shingles > 0").groupBy("set").agg(F.min("id").alias("least")).join(components, "set", "left")
    component = F.coalesce("component_id", "set")
    of_component = least.groupBy(component.alias("component")).agg(F.min("least").alias("reached"))
    reached = least.select("set", component.alias("component")).join(of_component, "component").select("set", "reached")
    return signed.join(reached, "set", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("reached", "id").alias("component_id"))


def keep_one_per_component(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with their own columns, without those that are similar to one of a smaller id.

    Rows of one ``doc_id`` stay or go together. Rows without an id stay.
    """
    others = similar_components(documents, "doc_id", n, percent).where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti").select(documents.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word shingles."""
    return similar_components(spark.read.parquet(table_path(sf_dir, "documents")))
