"""Exact top-k search by inner product over a bit-sliced index.

Vectors are whole numbers here. An index block holds some thousands of rows; for each component it has one bitmap
per bit of the quantised value, so that one machine word carries a bit of 64 rows. A query's scores come from
adding the bitmaps with logical operations, for all queries of a chunk at once. The best rows are then picked
from the most significant slice of the sums downward. Quantising moves a score by no more than a bound that is
known for each query, so the rows within that bound of the k-th are scored exactly, and the result is exact.

Every chunk of queries meets every block once. Vectors that are null or hold null or non-finite components take no
part; only vectors of the same length are compared. Repeated vectors tie and rank by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlens.llm.text import U64
from peerlens.sources.tables import table_path

BLOCK_ROWS = 8192
CHUNK_QUERIES = 512
ROW_BITS, QUERY_BITS = 8, 7
#: Queries whose sums are added at once; their slices should fit in a processor's cache.
TOGETHER = 64


def _packed(table: pa.Table) -> pa.Table:
    """One row with a block's ids and values, in order of id."""
    ids = table.column("id").to_numpy()
    order, size = np.argsort(ids), table.column("size")[0].as_py()
    values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
    one = lambda name: pa.array([table.column(name)[0].as_py()], pa.int64())
    return pa.table({"size": one("size"), "part": one("part"), "ids": pa.array([ids[order].tobytes()], pa.binary()),
                     "components": pa.array([values[order].tobytes()], pa.binary())})


def bit_slices(rows: np.ndarray, bits: int) -> np.ndarray:
    """Bitmaps over the rows for each component (first axis) and bit (second, least first)."""
    padded = np.zeros((rows.shape[1], bits, -(-len(rows) // 64) * 64), bool)
    for k in range(bits):
        padded[:, k, : len(rows)] = (rows.T >> k) & 1
    return np.packbits(padded, axis=2, bitorder="little").view(U64)


def add_slices(total: list[np.ndarray], slices: np.ndarray, keep: np.ndarray, shift: int) -> None:
    """Adds ``slices << shift`` to the sums of those queries whose ``keep`` is all ones."""
    carry = None
    for k in range(shift, len(total)):
        if k - shift < len(slices):
            other = slices[k - shift] & keep
            half = total[k] ^ other
            over = total[k] & other
            total[k], carry = (half, over) if carry is None else (half ^ carry, over | half & carry)
        else:
            total[k], carry = total[k] ^ carry, total[k] & carry


def candidates(rows: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """For each query (first axis) a superset of its k best rows, as truth values."""
    n, size = rows.shape
    lowest = int(rows.min(initial=0))
    row_shift = max(0, int(rows.max(initial=0) - lowest).bit_length() - ROW_BITS)
    query_shift = max(0, int(np.abs(queries).max(initial=0)).bit_length() - QUERY_BITS)
    small = (rows - lowest) >> row_shift
    coarse = (queries + ((1 << query_shift) >> 1)) >> query_shift  # to the nearest
    slices, weights = bit_slices(small, ROW_BITS), np.abs(coarse)
    words = slices.shape[2]
    ones = ~U64(0)
    width = int(weights.sum(1).max() * ((1 << ROW_BITS) - 1)).bit_length() + 1
    total = [np.zeros((len(queries), words), U64) for _ in range(width)]
    for d in range(size):
        # A negative weight counts the complement instead, which moves all of a query's sums alike.
        flipped = np.where(coarse[:, d] < 0, ones, U64(0))[:, None]
        column = [s ^ flipped for s in slices[d]]
        for b in range(QUERY_BITS + 1):
            keep = np.where((weights[:, d] >> b) & 1, ones, U64(0))[:, None]
            if keep.any():
                add_slices(total, column, keep, b)
    exists = np.packbits(np.arange(words * 64) < n, bitorder="little").view(U64)
    # From the top slice down: the bits of the k-th largest sum.
    sure, tied, kth = np.zeros((len(queries), words), U64), np.tile(exists, (len(queries), 1)), np.zeros(len(queries), np.int64)
    for b in reversed(range(width)):
        within = tied & total[b]
        enough = np.bitwise_count(sure | within).sum(1, dtype=np.int64) >= k
        kth += enough.astype(np.int64) << b
        sure = np.where(enough[:, None], sure, sure | within)
        tied = np.where(enough[:, None], within, tied & ~total[b])
    # What quantising can move a score by: the rows' remainders lie in [0, 2**row_shift), the queries' are known.
    left = (queries - (coarse << query_shift)).astype(float)
    norm = float(np.sqrt((rows.astype(float) ** 2).sum(1).max(initial=0)))
    error = np.abs(coarse << query_shift).sum(1) * float((1 << row_shift) - 1) + 2 * np.sqrt((left**2).sum(1)) * norm
    bound = np.maximum(0, kth - np.ceil(error / 2.0 ** (row_shift + query_shift)).astype(np.int64) - 1)
    above, equal = np.zeros_like(sure), np.tile(exists, (len(queries), 1))
    for b in reversed(range(width)):
        one = ((bound >> b) & 1).astype(bool)[:, None]
        above = np.where(one, above, above | equal & total[b])
        equal = np.where(one, equal & total[b], equal & ~total[b])
    return np.unpackbits((above | equal).view(np.uint8), axis=1, bitorder="little")[:, :n].astype(bool)


def _best(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
            rows, queries = (np.frombuffer(row[c], np.int64).reshape(-1, row["size"]) for c in ("components", "query_components"))
            found = []
            near = (x for first in range(0, len(queries), TOGETHER) for x in candidates(rows, queries[first : first + TOGETHER], k + 1))
            for query_id, query, maybe in zip(query_ids, queries, near):
                at = np.flatnonzero(maybe)
                at = at[ids[at] != query_id]
                scores = rows[at] @ query
                best = np.lexsort((ids[at], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[at[best]], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``, its own id left out.

    Both have ``id`` and ``vector``, an array of whole numbers. Returns ``query_id, rank, vec_id, score``.
    """
    def packed(rows: DataFrame, parts: int) -> DataFrame:
        placed = rows.where("size(vector) > 0").select("id", "vector", F.size("vector").cast("bigint").alias("size"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
        return placed.groupBy("size", "part").applyInArrow(_packed, "size bigint, part bigint, ids binary, components binary")

    blocks = vectors.count() // BLOCK_ROWS + 1
    chunks = (packed(queries, queries.count() // CHUNK_QUERIES + 1).drop("part")
              .select("size", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("part"),
                      F.col("ids").alias("query_ids"), F.col("components").alias("query_components")))
    found = packed(vectors, blocks).join(chunks, ["size", "part"]).mapInArrow(lambda b: _best(b, k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by inner product in steps of 1/1024."""
    component = lambda x: x.cast("double")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(component(x)) != float("inf")))
    vectors = (spark.read.parquet(table_path(sf_dir, "embeddings")).where(usable)
               .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(component(x) * 1024)).alias("vector")))
    return top_inner_products(vectors.where("id % 100 = 0"), vectors)
