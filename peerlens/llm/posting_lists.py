"""Finds near vectors by inner product through balanced posting lists.

1. A bounded sample of the vectors is halved again and again at the median along the line between two centres, until the parts
   are small. Their means are the centroids; as all parts are equally large, so are the posting lists, about.
2. The centroids form a graph in memory: each is linked to the nearest ones, and to some at doubling distances in the order
   of the halving, so that every centroid can be reached. A search keeps the best centroids seen so far and goes on to
   their neighbours until all of these are known.
3. Every vector is stored in the list of its nearest centroid. One near a boundary is also stored in the lists of other centroids
   that are about as near.
4. A query reads the lists of its nearest centroids: all whose distance is at most so many times that of the nearest. Their
   vectors are scored exactly.
5. Before that, each query is compared with a part of the vectors. The best of these are results too, and no list gives a vector that
   they all surpass. So a query gets about as many results from its lists however many they are.

How many times is measured, since it depends on the data. Some queries are first compared with all vectors, and the ratio
is the least that finds enough of their true neighbours. If no search for centroids is wide enough for that, the lists are made
fewer and larger. Vectors without any clusters so end up in few lists, most of which are read.

Vectors of different length have one more coordinate while lists are chosen, which makes them equally long: the largest inner
product then belongs to the smallest distance. Of equal vectors only the first by id can be among the best, so no more than
these are stored, however often a vector comes.

Vectors that are null, zero, or hold null or non-finite components take no part. Shorter vectors count as filled up with zeros. A
repeated row counts once; vectors that share an id are candidates of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlens.session import checkpoint_root
from peerlens.sources.tables import table_path

#: The sample that centroids are made of has about so many vectors at most, and each centroid stands for some of them.
SAMPLE_ROWS, ROWS_PER_CENTROID = 131_072, 8
#: Vectors for each list, while there are few enough lists.
LIST_ROWS = 512
BLOCK_ROWS, CHUNK_QUERIES = 8192, 512
NEAREST_LINKS = 16
#: Lists that a vector is stored in at most, and how many times as far as the nearest centroid the others may be.
COPIES, COPY_RATIO = 2, 1.1
#: Centroids that a query's search keeps.
WIDTH = 128
#: Queries that are compared with all vectors to choose the ratio, and the share of their neighbours to find.
TRIED_QUERIES, TARGET = 256, 0.96
SEARCHED_ROWS = 1024
#: Vectors that every query is compared with first: one in so many, and so many at most.
ONE_IN, FIRST_ROWS = 8, 8192
#: Queries for which a task remembers the score to reach, about.
REMEMBERED_QUERIES = 1_000_000


def balanced_parts(rows: np.ndarray, parts: int) -> list[np.ndarray]:
    """Row numbers in parts of equal size, each half of a larger one. Parts beside each other are near each other."""
    pending, done = [np.arange(len(rows))], []
    most = max(1, -(-len(rows) // parts))
    while pending:
        own = pending.pop()
        if len(own) <= most:
            done.append(own)
            continue
        points = rows[own]
        one = points[np.argmax(((points - points.mean(0)) ** 2).sum(1))]
        two = points[np.argmax(((points - one) ** 2).sum(1))]
        for _ in range(4):
            side = points @ (two - one)
            order = np.argsort(side, kind="stable")
            one, two = points[order[: len(own) // 2]].mean(0), points[order[len(own) // 2 :]].mean(0)
        pending += [own[order[len(own) // 2 :]], own[order[: len(own) // 2]]]
    return done


class CentroidGraph:
    """Centroids, each with its links to others."""

    def __init__(self, sample: np.ndarray, lists: int):
        parts = balanced_parts(sample, lists)
        self.points = np.array([sample[p].mean(0) for p in parts], np.float32)
        self.norms = (self.points**2).sum(1)
        n = len(parts)
        steps = 1 << np.arange(max(1, (n - 1).bit_length()))
        far = (np.arange(n)[:, None] + np.concatenate([steps, -steps])) % n
        near = [np.argsort(self.norms - 2 * self.points[a : a + 512] @ self.points.T, axis=1)[:, : NEAREST_LINKS + 1] for a in range(0, n, 512)]
        self.links = np.hstack([np.concatenate(near), far]).astype(np.int32)
        self.entries = np.unique(np.linspace(0, n - 1, min(n, 64)).astype(np.int32))

    def _distances(self, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances but for the rows' own length."""
        return self.norms[nodes] - 2 * np.einsum("qd,qnd->qn", rows, self.points[nodes])

    def search(self, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each row the nearest centroids that the search finds, nearest first, and their distances."""
        rows, width = rows.astype(np.float32), min(width, len(self.points))
        nodes = np.tile(self.entries, (len(rows), 1))
        found = self._distances(rows, nodes)
        seen = np.zeros(nodes.shape, bool)
        while True:
            # Of equal nodes one stays, if possible one whose links are known.
            order = np.argsort(2 * nodes - seen, axis=1, kind="stable")
            nodes, found, seen = (np.take_along_axis(x, order, 1) for x in (nodes, found, seen))
            found[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = np.inf
            best = np.argsort(found, axis=1, kind="stable")[:, :width]
            nodes, found, seen = (np.take_along_axis(x, best, 1) for x in (nodes, found, seen))
            seen |= np.isinf(found)
            active = np.flatnonzero(~seen.all(1))
            if not len(active):
                return nodes, np.sqrt(np.maximum(0, found + (rows.astype(float) ** 2).sum(1)[:, None]))
            next_one = np.argmin(seen, axis=1)[active]
            more = np.repeat(nodes[:, :1], self.links.shape[1], axis=1)
            far = np.full(more.shape, np.inf, np.float32)
            more[active] = self.links[nodes[active, next_one]]
            far[active] = self._distances(rows[active], more[active])
            seen[active, next_one] = True
            nodes, found, seen = np.hstack([nodes, more]), np.hstack([found, far]), np.hstack([seen, np.zeros(more.shape, bool)])

    def lists_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of rows, and the lists to store them in."""
        nodes, distances = self.search(rows, COPIES)
        chosen = distances <= COPY_RATIO * distances[:, :1]
        return np.nonzero(chosen)[0], nodes[chosen]

    def lists_for(self, queries: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Places of queries, and the lists that they read."""
        nodes, distances = self.search(queries, WIDTH)
        chosen = distances <= ratio * distances[:, :1]
        return np.nonzero(chosen)[0], nodes[chosen]

    def ratio_for(self, queries: np.ndarray, near: np.ndarray, share: float) -> float | None:
        """The least ratio at which queries read a list of so many of the rows in ``near``, one for each query; None if there is none."""
        nodes, distances = self.search(queries, WIDTH)
        at, lists = self.lists_of(near)
        ratios = np.where(nodes[at] == lists[:, None], distances[at] / np.maximum(distances[at, :1], 1e-12), np.inf).min(1)
        least = np.full(len(queries), np.inf)
        np.minimum.at(least, at, ratios)
        ratio = float(np.sort(least)[int(np.ceil(share * len(least))) - 1])
        return ratio * (1 + 1e-6) if ratio < np.inf else None


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _dealt(batches: Iterator[pa.RecordBatch], size: int, kind: str, lists_of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
           floors: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
    """Vectors with each of their lists, and queries with the score that a result must reach."""
    for batch in batches:
        for first in range(0, batch.num_rows, SEARCHED_ROWS):
            part = batch.slice(first, SEARCHED_ROWS)
            rows = _matrix(part.column("vector"), size)
            at, lists = lists_of(rows)
            raw = pa.array([r.tobytes() for r in rows.astype(kind)], pa.binary())
            columns = {"list": pa.array(lists.astype(np.int32)), "id": part.column("id").take(pa.array(at)), "components": raw.take(pa.array(at))}
            if floors:
                columns["floor"] = pa.array(floors(part.column("id").to_numpy(), rows)[at])
            yield pa.RecordBatch.from_pydict(columns)


def levelled(rows: np.ndarray, longest: float | None) -> np.ndarray:
    """The rows with one more coordinate: 0, or what makes them as long as the longest."""
    more = np.zeros(len(rows)) if longest is None else np.sqrt(np.maximum(0, longest - (rows**2).sum(1)))
    return np.column_stack([rows, more])


def _packed(table: pa.Table) -> pa.Table:
    """A list's rows as one, with the bytes of each column in a row."""
    numbers = {f"{c}s": pa.array([table.column(c).to_numpy().tobytes()], pa.binary()) for c in ("id", "floor") if c in table.column_names}
    return pa.table({"list": table.column("list")[:1], "components": pa.array([b"".join(table.column("components").to_pylist())], pa.binary()), **numbers})


def best_rows(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the places of its k best rows, best first, and their scores."""
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids] = -np.inf
    # A product of matrices may round equal rows differently, so those about as good are scored again one by one.
    last = max(0, len(ids) - k)
    slack = 1e-12 * np.abs(queries).sum(1) * np.abs(rows).max(initial=0)
    for query_id, query, near in zip(query_ids, queries, rough >= (np.partition(rough, last, axis=1)[:, last] - slack)[:, None]):
        at = np.flatnonzero(near)
        at = at[ids[at] != query_id]
        scores = (rows[at] * query).sum(1)
        order = np.lexsort((ids[at], -scores))[:k]
        yield at[order], scores[order]


def _best(batches: Iterator[pa.RecordBatch], k: int, size: int, kind: str) -> Iterator[pa.RecordBatch]:
    """The best of a block for each query of a chunk, without those below the query's floor or surpassed by k rows of an earlier block."""
    least: dict[int, float] = {}
    for batch in batches:
        if len(least) > REMEMBERED_QUERIES:
            least.clear()
        for row in batch.to_pylist():
            ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
            rows, queries = (np.frombuffer(row[c], kind).astype(float).reshape(-1, size) for c in ("components", "query_components"))
            best = []
            for query_id, floor, (at, scores) in zip(query_ids.tolist(), np.frombuffer(row["floors"]), best_rows(ids, rows, query_ids, queries, k)):
                bound = max(floor, least.get(query_id, -np.inf))
                if len(at) == k:
                    least[query_id] = max(bound, scores[-1])
                good = scores >= bound
                best.append((np.full(good.sum(), query_id), ids[at[good]], scores[good]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*best)], ["query_id", "vec_id", "score"])


class FirstRows:
    """Some of the vectors, for a first comparison with every query."""

    def __init__(self, table: pa.Table, size: int, k: int):
        self.ids, self.rows, self.k = table.column("id").to_numpy(), _matrix(table.column("vector").combine_chunks(), size), k

    def floors(self, query_ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """For each query the score that k of the vectors reach."""
        if not len(self.ids):
            return np.full(len(query_ids), -np.inf)
        return np.array([scores[-1] if len(scores) == self.k else -np.inf for _, scores in best_rows(self.ids, self.rows, query_ids, queries, self.k)])

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best of the vectors for each query."""
        for batch in batches:
            for first in range(0, batch.num_rows if len(self.ids) else 0, SEARCHED_ROWS):
                part = batch.slice(first, SEARCHED_ROWS)
                query_ids = part.column("id").to_numpy()
                found = [*best_rows(self.ids, self.rows, query_ids, _matrix(part.column("vector"), self.rows.shape[1]), self.k)]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, [len(at) for at, _ in found])), pa.array(self.ids[np.concatenate([at for at, _ in found])]),
                                                  pa.array(np.concatenate([scores for _, scores in found]))], ["query_id", "vec_id", "score"])


def _true_neighbours(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best of a batch for each of a few queries, with their vectors."""
    for batch in batches:
        for first in range(0, batch.num_rows, SEARCHED_ROWS):
            part = batch.slice(first, SEARCHED_ROWS)
            found = [*best_rows(part.column("id").to_numpy(), _matrix(part.column("vector"), queries.shape[1]), query_ids, queries, k)]
            at = pa.array(np.concatenate([x for x, _ in found]))
            query = np.repeat(np.arange(len(queries)), [len(x) for x, _ in found])
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(np.concatenate([x for _, x in found])), part.column("vector").take(at)], ["query", "score", "vector"])


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of the vectors that take part."""
    rows = vectors.select(F.col("id").cast("bigint").alias("id"), "vector")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _few(rows: DataFrame, count: int, most: int) -> pa.Table:
    """About so many rows at most, chosen by a hash of their ids."""
    return rows.where(F.pmod(F.xxhash64("id"), F.lit(count // most + 1)) == 0).limit(2 * most).toArrow()


def _fitted(rows: DataFrame, asked: DataFrame, count: int, queries: int, size: int, longest: float, k: int) -> tuple[CentroidGraph, float]:
    """Centroids, and the ratio of distances up to which a query reads their lists."""
    vectors = lambda table: _matrix(table.column("vector").combine_chunks(), size)
    sample, tried = levelled(vectors(_few(rows, count, SAMPLE_ROWS)), longest), _few(asked, queries, TRIED_QUERIES)
    ids, points = tried.column("id").to_numpy(), vectors(tried)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    kind = rows.schema["vector"].dataType.simpleString()
    near = (rows.mapInArrow(lambda b: _true_neighbours(b, ids, points, k), f"query bigint, score double, vector {kind}")
            .withColumn("rank", rank).where(F.col("rank") <= k).toArrow()) if len(points) else None
    lists = min(count // LIST_ROWS, SAMPLE_ROWS // ROWS_PER_CENTROID) + 1
    while True:
        graph = CentroidGraph(sample if len(sample) else np.zeros((1, size + 1)), lists)
        if not near or len(graph.points) <= 1:
            return graph, 1.0
        ratio = graph.ratio_for(levelled(points, None)[near.column("query").to_numpy()], levelled(vectors(near), longest), TARGET)
        if ratio:
            return graph, ratio
        lists = lists // 4 + 1


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product found for each of ``queries``, its own id left out.

    Both have ``id`` and ``vector``, an array of floats or doubles. Returns ``query_id, rank, vec_id, score``; equal scores rank by id.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = usable(vectors).distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    asked = usable(queries)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, size, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(squares)).first()
    number, longer = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count or not number:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size = max(size, longer)
    kind = "f4" if all(df.schema["vector"].dataType.simpleString() == "array<float>" for df in (rows, asked)) else "f8"
    graph, ratio = _fitted(rows, asked, count, number, size, longest, k)
    lists, shared = len(graph.points), spark.sparkContext.broadcast(graph)
    compared = spark.sparkContext.broadcast(FirstRows(_few(rows, count, min(FIRST_ROWS, count // ONE_IN + 1)), size, k))

    def packed(dealt: DataFrame, parts: int, more: str = "") -> DataFrame:
        return dealt.groupBy("list", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")).applyInArrow(_packed, f"list int, ids binary, components binary{more}")

    schema = "list int, id bigint, components binary"
    stored = rows.mapInArrow(lambda b: _dealt(b, size, kind, lambda x: shared.value.lists_of(levelled(x, longest))), schema)
    reading = asked.mapInArrow(lambda b: _dealt(b, size, kind, lambda x: shared.value.lists_for(levelled(x, None), ratio), compared.value.floors), f"{schema}, floor double")
    blocks = packed(stored, count * COPIES // lists // BLOCK_ROWS + 1)
    chunks = packed(reading, number * min(lists, WIDTH) // lists // CHUNK_QUERIES + 1, ", floors binary")
    met = blocks.join(chunks.select("list", F.col("ids").alias("query_ids"), F.col("components").alias("query_components"), "floors"), "list")
    # A vector comes once from each of its lists, and from the first comparison, with the same rank.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    results = "query_id bigint, vec_id bigint, score double"
    first = asked.mapInArrow(lambda b: compared.value.best(b), results)
    found = met.mapInArrow(lambda b: _best(b, k, size, kind), results).union(first).withColumn("rank", rank).where(F.col("rank") <= k)
    return found.groupBy("query_id", "rank").agg(F.min("vec_id").alias("vec_id"), F.min("score").alias("score"))


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest embeddings found for every twentieth one, by inner product."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings")).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors.where("id % 20 = 0"), vectors)
