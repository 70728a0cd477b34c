"""Approximate nearest neighbours by cosine, with a tree of k-means clusters.

The tree is grown on a bounded sample; then every vector is filed in a leaf.
A query walks the tree best-bin-first: a priority queue holds the clusters seen
so far, and the closest one is opened next, until enough leaves are visited.
How many are enough is calibrated, not guessed: for some queries the true
neighbours among all vectors are found first, and visits are widened until the
wanted share of these neighbours lies in visited leaves.

Vectors and queries meet in blocks.  Leaves that lie close together share a
bucket; a query is sent once to each bucket it visits and compared with the bucket's vectors by one matrix
product per block, leaving out leaves it does not visit.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.common import stored

#: Vectors the tree is grown on, at most.
SAMPLE = 20_000
BRANCHES = 8
#: A cluster of the sample with no more vectors than this is a leaf.
LEAF = 64
BUCKETS = 32
#: Vectors and queries in a block.
BLOCK, QUERIES = 4096, 512
#: Vectors of one bucket that a task gets, on average at most.
ROWS_PER_TASK = 1_000_000


class Tree:
    """Clusters of unit vectors; ``children`` of a leaf are empty, and ``leaf`` is its number in tree order.

    ``held`` is the number of vectors filed in each leaf, once it is known.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.centres, self.children, self.leaf, self.n_leaves = [], [], [], 0
        self.held: dict[int, int] = {}
        self._grow(vectors, np.random.default_rng(seed))

    def _grow(self, vectors: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.children)
        self.centres.append(np.empty((0, vectors.shape[1])))
        self.children.append([])
        self.leaf.append(-1)
        different = np.unique(vectors, axis=0) if len(vectors) > LEAF else vectors[:0]
        if len(different) <= 1:
            self.leaf[node], self.n_leaves = self.n_leaves, self.n_leaves + 1
            return node
        centres = different[rng.choice(len(different), min(BRANCHES, len(different)), replace=False)]
        for _ in range(10):
            nearest = (vectors @ centres.T).argmax(axis=1)
            sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        nearest = (vectors @ centres.T).argmax(axis=1)
        used = [k for k in range(len(centres)) if (nearest == k).any()]
        if len(used) == 1:
            self.leaf[node], self.n_leaves = self.n_leaves, self.n_leaves + 1
            return node
        self.centres[node] = centres[used]
        self.children[node] = [self._grow(vectors[nearest == k], rng) for k in used]
        return node

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        found = np.zeros(len(vectors), dtype=np.int64)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if self.leaf[node] >= 0:
                found[rows] = self.leaf[node]
            elif len(rows):
                nearest = (vectors[rows] @ self.centres[node].T).argmax(axis=1)
                open_nodes += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return found

    def visit(self, query: np.ndarray, leaves: int, least: int = 0) -> list[int]:
        """The first ``leaves`` leaves for a query, most promising first, and more until they hold ``least`` vectors."""
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or held < least):
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
                held += self.held.get(self.leaf[node], 0)
            else:
                for closeness, child in zip((self.centres[node] @ query).tolist(), self.children[node], strict=True):
                    heapq.heappush(queue, (-closeness, child))
        return found


def usable(vector: Column, size: int) -> Column:
    """True for vectors of ``size`` finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _blocks(vectors: DataFrame, tree, size: int, salts: int) -> DataFrame:
    """All vectors by bucket, in blocks of ids, leaves and components."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.value.file(_unit(_matrix(batch["vector"], size))) if batch.num_rows else np.empty(0, np.int64)
            bucket = leaf * BUCKETS // tree.value.n_leaves
            yield pa.record_batch({"id": batch["id"], "vector": batch["vector"], "leaf": pa.array(leaf), "bucket": pa.array(bucket)})

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]
            for a, end in zip(cuts, cuts[1:], strict=False):
                for start in range(a, end, BLOCK):
                    part = batch.slice(start, min(BLOCK, end - start))
                    raw = [part["id"].to_numpy().astype("<i8"), part["leaf"].to_numpy().astype("<i8"), _matrix(part["vector"], size)]
                    yield pa.record_batch({"bucket": part["bucket"][:1], **{n: pa.array([x.tobytes()], pa.binary()) for n, x in zip(("ids", "leaves", "vectors"), raw, strict=True)}})

    filed = vectors.mapInArrow(file, "id long, vector array<double>, leaf long, bucket long")
    dealt = filed.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts))).repartition("bucket", "salt")
    once = dealt.distinct().sortWithinPartitions("bucket", "id")  # repeated rows lie in one partition already
    return once.mapInArrow(block, "bucket long, ids binary, leaves binary, vectors binary")


def _held(blocks: DataFrame) -> dict[int, int]:
    """The number of vectors in each leaf."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaves in batch["leaves"].to_pylist():
                leaf, n = np.unique(np.frombuffer(leaves, "<i8"), return_counts=True)
                yield pa.record_batch({"leaf": pa.array(leaf), "n": pa.array(n)})

    counts = blocks.select("leaves").mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n"))
    return {row.leaf: row.n for row in counts.collect()}  # no more rows than the tree has leaves


def _nearest(queries: DataFrame, blocks: DataFrame, tree, size: int, leaves: int, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each query in the leaves it visits, ``leaves`` or as many as hold ``k`` others, with their leaf."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES):
                part = batch.slice(start, QUERIES)
                ids, vectors = part["id"].to_numpy().astype("<i8"), _matrix(part["vector"], size)
                visits = np.zeros((len(ids), tree.value.n_leaves), dtype=bool)
                for row, query in zip(visits, _unit(vectors), strict=True):
                    row[tree.value.visit(query, leaves, k + 1)] = True  # the query itself is filed too
                buckets = np.arange(tree.value.n_leaves) * BUCKETS // tree.value.n_leaves
                for bucket in np.unique(buckets[visits.any(axis=0)]):
                    goes = visits[:, buckets == bucket].any(axis=1)
                    raw = [ids[goes], vectors[goes], np.packbits(visits[goes], axis=1)]
                    yield pa.record_batch({"bucket": pa.array([bucket]), **{n: pa.array([x.tobytes()], pa.binary()) for n, x in zip(("query_ids", "queries", "visits"), raw, strict=True)}})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, leaf, vectors = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["leaves"], "<i8"), np.frombuffer(row["vectors"]).reshape(-1, size)
                query_ids, queries = np.frombuffer(row["query_ids"], "<i8"), np.frombuffer(row["queries"]).reshape(-1, size)
                visits = np.unpackbits(np.frombuffer(row["visits"], "u1").reshape(len(query_ids), -1), axis=1)[:, leaf]
                close = np.round(_unit(queries) @ _unit(vectors).T, 12)  # equal vectors must tie
                close[(visits == 0) | (query_ids[:, None] == ids)] = -np.inf
                least = np.partition(close, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(query_ids), -2.0)
                out = []
                for q, (query_id, query) in enumerate(zip(query_ids.tolist(), queries, strict=True)):
                    among = np.flatnonzero((close[q] >= least[q]) & (close[q] >= -2))
                    among = among[np.lexsort((ids[among], -close[q][among]))[:k]]
                    out += [(query_id, int(ids[v]), cosine(query, vectors[v]), int(leaf[v])) for v in among]
                columns = list(zip(*out, strict=True)) or [()] * 4
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()), strict=True)], names=["query_id", "vec_id", "score", "leaf"])

    sent = queries.mapInArrow(send, "bucket long, query_ids binary, queries binary, visits binary")
    found = blocks.join(sent, "bucket").drop("bucket").mapInArrow(compare, "query_id long, vec_id long, score double, leaf long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def cosine(a: np.ndarray, b: np.ndarray) -> float:
    """The cosine of two vectors that are not zero, scaled by powers of two first so that no square is too large or small."""
    a, b = (np.ldexp(x, -int(np.frexp(np.abs(x).max())[1])) for x in (a, b))
    return float((a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, recall: float = 0.97, calibrated_on: int = 256) -> DataFrame:
    """The ``k`` nearest other vectors of each vector for which ``queries`` is true.

    ``vectors`` has an ``id`` and a ``vector``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the cosine in double precision; ties go
    to the smaller id.  Visits are widened until the neighbours found for
    ``calibrated_on`` queries are at least the share ``recall`` of their true ones.
    A query has fewer than ``k`` neighbours only if there are fewer other vectors.
    Null, zero and non-finite vectors take no part, nor do those of a length
    other than the most frequent.  Repeated rows count once.  Rows that repeat an id never
    count as each other's neighbours.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>").alias("vector")).where(F.col("id").isNotNull())
    usual = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], empty)
    size = usual["size"]
    rows = stored(rows.where(usable(F.col("vector"), size)), "vectors")
    n = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    if not n:
        return spark.createDataFrame([], empty)
    tree = Tree(_unit(_matrix(sample, size)))
    shared = spark.sparkContext.broadcast(tree)
    blocks = stored(_blocks(rows, shared, size, 1 + n // (BUCKETS * ROWS_PER_TASK)), "blocks")
    tree.held = _held(blocks)
    shared = spark.sparkContext.broadcast(tree)

    asked = rows.where(queries).distinct()
    some = asked.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(calibrated_on)
    true = _nearest(some, blocks, shared, size, tree.n_leaves, k).select("query_id", "leaf").collect()  # k rows a query
    orders = {row.id: {leaf: i for i, leaf in enumerate(tree.visit(_unit(np.array([row.vector]))[0], tree.n_leaves))} for row in some.collect()}
    needed = sorted(orders[row.query_id][row.leaf] + 1 for row in true)
    leaves = needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1
    return _nearest(asked, blocks, shared, size, leaves, k).select("query_id", "rank", "vec_id", "score")
