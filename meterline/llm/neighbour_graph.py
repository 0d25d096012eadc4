"""Approximate nearest neighbours by NN-descent and greedy graph search.

A neighbour of a neighbour is likely to be a neighbour. Starting from random
projection trees, every vector meets its neighbours' neighbours in rounds of
joins and keeps the nearest, until the lists hardly change. A query walks the
resulting graph: it keeps a beam of the nearest vectors found, and each round
expands those it has not visited. The beam widens until that hardly finds
nearer vectors any more, so a larger table is searched further.

Nearness is the largest inner product in double precision. Equal vectors are
one node of the graph, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.storage import stored

NEIGHBOURS = 30
TREES = 12
# Vectors compared with each other in one leaf of a tree.
LEAF = 1500
# Sample of vectors, at most, that the trees' splits are taken from.
SPLIT_SAMPLE = 20_000
DESCENT_BREADTH = 8
SEARCH_BREADTH = 100
# Rounds before a search may count as settled: the first ones only see what the
# graph's own lists hold.
FEWEST_SEARCHES = 4
# Width of the first beam; each round adds what it expands.
BEAM = 400
# Lists are settled when a smaller share of their entries is new.
SETTLED = 0.001
SETTLED_ANSWERS = 0.005
# Bytes of vectors that a task holds while others are compared with them. The
# fewer blocks there are, the fewer copies of a vector travel to them.
BLOCK_BYTES = 32 << 20

_NEAR = "array<struct<far:double,other:long>>"


def _dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left.astype(np.float64), right.astype(np.float64))


def _rows_to_lists(count: int, rows: np.ndarray, far: np.ndarray, other: np.ndarray, keep: int) -> pa.Array:
    """The ``keep`` nearest of every row as a list column."""
    order = np.lexsort((other, far, rows))
    rows, far, other = rows[order], far[order], other[order]
    first = np.searchsorted(rows, np.arange(count + 1))
    kept = np.arange(len(rows)) - first[rows] < keep
    near = pa.StructArray.from_arrays([pa.array(far[kept]), pa.array(other[kept])], ["far", "other"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[kept], np.arange(count + 1)), pa.int32()), near)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


def _valid_vectors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.array([v.is_valid and len(v.values) == size and not v.values.null_count for v in batch.column(1)], bool)
            batch = batch.filter(pa.array(fits))
            if len(batch):
                rows = batch.column(1).flatten().to_numpy().reshape(-1, size) + 0.0
                good = np.isfinite(rows).all(1) & (rows != 0).any(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).filter(pa.array(good)), pa.array([r.tobytes() for r in rows[good]], pa.binary())],
                    ["id", "vector"])
    return run


def _leaf_numbers(planes: np.ndarray, cuts: list[list[np.ndarray]], size: int):
    """Every vector once per tree, with the leaf it falls in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), size)
            for tree, levels in enumerate(cuts):
                leaf = np.zeros(len(vectors), np.int64)
                for level, cut in enumerate(levels):
                    leaf = leaf * 2 + (vectors @ planes[tree, level] > cut[leaf])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * len(cuts) + tree), batch.column(0), batch.column(1)], ["leaf", "node", "vector"])
    return run


def _meet_in_leaves(size: int, keep: int):
    def meet(ids, vectors):
        close = vectors @ vectors.T
        np.fill_diagonal(close, -np.inf)
        most = min(keep, len(ids) - 1)
        other = np.argpartition(-close, most - 1, 1)[:, :most].ravel() if most else np.zeros(0, np.int64)
        rows = np.repeat(np.arange(len(ids)), most)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), _rows_to_lists(len(ids), rows, -_dots(vectors[rows], vectors[other]), ids[other], keep)],
            ["node", "near"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, leaf = [], None
        for batch in batches:
            leaves = batch.column(0).to_numpy()
            edges = np.flatnonzero(np.append(True, leaves[1:] != leaves[:-1]))
            for begin, end in zip(edges.tolist(), [*edges[1:].tolist(), len(leaves)]):
                for start in range(begin, end, LEAF):
                    part = batch.slice(start, min(LEAF, end - start))
                    if held and (leaves[start] != leaf or sum(map(len, held)) + len(part) > 2 * LEAF):
                        whole = pa.Table.from_batches(held).combine_chunks()
                        yield meet(whole["node"].to_numpy(), _matrix(whole["vector"], size))
                        held = []
                    held.append(part)
                    leaf = leaves[start]
        if held:
            whole = pa.Table.from_batches(held).combine_chunks()
            yield meet(whole["node"].to_numpy(), _matrix(whole["vector"], size))
    return run


def _requests_by_block(blocks: int):
    """Split the vectors that each node asks for by the block that has them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2)
            rows = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy(zero_copy_only=False))
            others = wanted.flatten().to_numpy()
            key = (others % blocks) * len(batch) + rows
            order = np.argsort(key, kind="stable")
            groups, first = np.unique(key[order], return_index=True)
            which = pa.array(groups % len(batch))
            yield pa.RecordBatch.from_arrays(
                [pa.array((groups // len(batch)).astype(np.int64)), pa.array(np.ones(len(groups), np.int8)),
                 batch.column(0).take(which), batch.column(1).take(which),
                 pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.array(others[order]))],
                ["block", "kind", "node", "vector", "others"])
    return run


def _score_in_blocks(size: int, keep: int):
    """Rows come by block, its vectors before the requests for them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors = None, [], []
        for batch in batches:
            state = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            edges = np.flatnonzero(np.append(True, state[1:] != state[:-1])).tolist()
            for begin, end in zip(edges, [*edges[1:], len(state)]):
                if state[begin] // 2 != block:
                    block, ids, vectors = state[begin] // 2, [], []
                for start in range(begin, end, 500):
                    part = batch.slice(start, min(500, end - start))
                    mine = _matrix(part.column(3), size)
                    if state[begin] % 2 == 0:
                        ids.append(part.column(2).to_numpy())
                        vectors.append(mine)
                        continue
                    if len(ids) > 1:
                        ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    others = part.column(4).flatten().to_numpy()
                    rows = np.repeat(np.arange(len(part)), part.column(4).value_lengths().to_numpy(zero_copy_only=False))
                    at = np.searchsorted(ids[0], others)
                    far = np.concatenate([-_dots(vectors[0][at[k:k + 20_000]], mine[rows[k:k + 20_000]])
                                          for k in range(0, len(at), 20_000)])
                    yield pa.RecordBatch.from_arrays(
                        [part.column(2), _rows_to_lists(len(part), rows, far, others, keep)], ["node", "near"])
    return run


def _nearest(lists: DataFrame, keep: int) -> DataFrame:
    """Merge lists of one node to its ``keep`` nearest."""
    def merge(near: pa.Array) -> pa.Array:
        rows = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy(zero_copy_only=False))
        far, other = (near.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        order = np.lexsort((other, far, rows))
        again = (np.diff(rows[order]) == 0) & (np.diff(other[order]) == 0)
        once = order[np.append(True, ~again)] if len(order) else order
        return _rows_to_lists(len(near), rows[once], far[once], other[once], keep)

    merge.__annotations__ = {"near": pa.Array, "return": pa.Array}
    return lists.groupBy("node").agg(F.flatten(F.collect_list("near")).alias("near")).select(
        "node", F.arrow_udf(merge, _NEAR)("near").alias("near"))


def _others(near: str = "near") -> Column:
    return F.transform(near, lambda x: x["other"])


def _share_new(lists: DataFrame, now: Column, before: Column) -> float:
    """Share of the entries of all lists that they did not have before."""
    found = lists.agg(F.sum(F.size(F.array_except(now, before))).alias("new"), F.sum(F.size(now)).alias("every")).first()
    return (found["new"] or 0) / max(found["every"] or 0, 1)


class NeighbourGraph:
    """A neighbour graph over a table of vectors."""

    def __init__(self, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"):
        """Index every valid vector. Rows without an id, and vectors that are
        null, zero, of an unusual length or not finite throughout, are left
        out. Rows may share an id. Other columns are not read."""
        rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                              F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null")
        sizes = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
        common = sizes.orderBy(F.desc("count"), "size").first()
        self.size = common["size"] if common else 1
        self.rows = stored(rows.mapInArrow(_valid_vectors(self.size), "id long, vector binary"), "vectors")

    def nodes(self, keep: int) -> DataFrame:
        """Distinct vectors with the ``keep`` smallest ids that have each,
        numbered by the smallest."""
        place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        few = self.rows.distinct().withColumn("place", place).where(F.col("place") <= keep)
        ids = few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        return stored(ids.orderBy(F.col("ids")[0], "vector").select(
            F.monotonically_increasing_id().alias("node"), "ids", "vector"), "vector-nodes")

    def _first_lists(self, nodes: DataFrame, count: int) -> DataFrame:
        """Neighbours within the leaves of random projection trees."""
        share = min(1.0, SPLIT_SAMPLE / max(count, 1))
        chosen = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
        sample = _matrix(pa.array([r.vector for r in nodes.where(chosen).select("vector").limit(2 * SPLIT_SAMPLE).collect()],
                                  pa.binary()), self.size)
        depth = max(0, int(np.ceil(np.log2(max(count, 1) / LEAF))))
        planes = np.random.default_rng(7).standard_normal((TREES, max(depth, 1), self.size))
        cuts = []
        for tree in range(TREES if depth else 1):
            leaf, levels = np.zeros(len(sample), np.int64), []
            for level in range(depth):
                across = sample @ planes[tree, level]
                order = np.lexsort((across, leaf))
                edges = np.searchsorted(leaf[order], np.arange((1 << level) + 1))
                middle = np.minimum((edges[:-1] + edges[1:]) // 2, len(order) - 1)
                levels.append(across[order][middle])
                leaf = leaf * 2 + (across > levels[-1][leaf])
            cuts.append(levels)
        leaves = nodes.select("node", "vector").mapInArrow(
            _leaf_numbers(planes, cuts, self.size), "leaf long, node long, vector binary")
        met = leaves.repartition("leaf").sortWithinPartitions("leaf", F.xxhash64("node")).mapInArrow(
            _meet_in_leaves(self.size, NEIGHBOURS), f"node long, near {_NEAR}")
        return _nearest(met, NEIGHBOURS)

    def _expand(self, lists: DataFrame, graph: DataFrame, nodes: DataFrame, count: int, breadth: int, keep: int) -> DataFrame:
        """Meet the neighbours of the nearest unvisited nodes of every list."""
        fresh = lists.withColumn("fresh", F.slice(F.array_except(_others(), "visited"), 1, breadth))
        via = fresh.select(F.col("node").alias("from"), F.explode("fresh").alias("node")).join(graph, "node")
        met = via.groupBy(F.col("from").alias("node")).agg(F.array_distinct(F.flatten(F.collect_list("around"))).alias("met"))
        known = F.concat(_others(), F.array("node"))
        requests = (met.join(lists, "node").join(nodes.select("node", "vector"), "node")
                    .select("node", "vector", F.array_except("met", known).alias("others")).where("size(others) > 0"))
        blocks = max(1, -(-count * self.size * 8 // BLOCK_BYTES))
        # Few blocks are held by several tasks each, which share the requests.
        shares = max(1, -(-2 * nodes.sparkSession.sparkContext.defaultParallelism // blocks))
        schema = "block long, kind byte, node long, vector binary, others array<long>"
        share = F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
        held = nodes.select("*", share.alias("share")).select(
            (F.pmod("node", F.lit(blocks)) * shares + F.col("share")).alias("block"), F.lit(0).cast("byte").alias("kind"),
            "node", "vector", F.expr("cast(array() as array<long>)").alias("others"))
        asked = requests.mapInArrow(_requests_by_block(blocks), schema).withColumn(
            "block", F.col("block") * shares + F.pmod(F.xxhash64("node"), F.lit(shares)))
        scored = (held.union(asked).repartition("block")
                  .sortWithinPartitions("block", "kind", "node")
                  .mapInArrow(_score_in_blocks(self.size, keep), f"node long, near {_NEAR}"))
        visited = fresh.select("node", F.concat("visited", "fresh").alias("visited"), _others().alias("before"))
        return stored(_nearest(lists.select("node", "near").union(scored), keep).join(visited, "node").select(
            "node", "near", "visited", "before"), "vector-lists")

    def _around(self, lists: DataFrame) -> DataFrame:
        """Neighbours of every node in both directions. Of the many that may
        name one node, the nearest name it back."""
        edges = lists.select("node", F.explode("near").alias("edge")).select(
            F.col("edge.other").alias("to"), F.col("edge.far").alias("far"), "node")
        place = F.row_number().over(Window.partitionBy("to").orderBy("far", "node"))
        back = edges.withColumn("place", place).where(F.col("place") <= NEIGHBOURS).groupBy(F.col("to").alias("node")).agg(
            F.collect_list("node").alias("back"))
        empty = F.expr("cast(array() as array<long>)")
        return stored(lists.join(back, "node", "left").select(
            "node", F.array_union(_others(), F.coalesce("back", empty)).alias("around")), "vector-graph")

    def _walk(self, beams: DataFrame, graph: DataFrame, nodes: DataFrame, count: int, k: int) -> DataFrame:
        """Expand beams until the ``k`` nearest of each hardly change."""
        searches, new = 0, 1.0
        while searches < FEWEST_SEARCHES or new >= SETTLED_ANSWERS:
            beams = self._expand(beams, graph, nodes, count, SEARCH_BREADTH, BEAM + searches * SEARCH_BREADTH)
            new = _share_new(beams, F.slice(_others(), 1, k), F.slice("before", 1, k))
            beams, searches = beams.drop("before"), searches + 1
        return beams

    def search(self, queries: Column, k: int = 20) -> DataFrame:
        """The ``k`` nearest other rows of every row that ``queries`` selects by
        ``id``: (query_id, rank, vec_id, score), ties to the smaller id.

        Rows that share an id are asked and found as one, by the nearest of
        their vectors; where they take several of the ``k`` places, fewer ids
        are returned.
        """
        nodes = self.nodes(k + 1)
        count = nodes.count()
        none = F.expr("cast(array() as array<long>)")
        lists = stored(self._first_lists(nodes, count).withColumn("visited", none), "vector-lists")
        while True:
            lists = self._expand(lists, self._around(lists), nodes, count, DESCENT_BREADTH, NEIGHBOURS)
            if _share_new(lists, _others(), F.col("before")) < SETTLED:
                break
            lists = lists.drop("before")
        graph = self._around(lists)

        asked = self.rows.where(queries).select(F.col("id").alias("query_id"), "vector").distinct().join(
            nodes.select("node", "vector"), "vector")
        asked = stored(asked.select("query_id", "node", "vector"), "vector-queries")
        beams = lists.join(asked.select("node").distinct(), "node").withColumn("visited", none)
        beams = self._walk(beams.select("node", "near", "visited"), graph, nodes, count, k)

        itself = asked.dropDuplicates(["node"]).mapInArrow(_with_itself(self.size), f"node long, near {_NEAR}")
        near = _nearest(beams.select("node", "near").union(itself), k + 1)
        members = (near.select("node", F.explode("near").alias("edge"))
                   .join(nodes.select(F.col("node").alias("other"), "ids"), F.col("edge.other") == F.col("other"))
                   .select("node", F.transform("ids", lambda i: F.struct(F.col("edge.far").alias("far"), i.alias("other"))).alias("near")))
        found = asked.select("query_id", "node").join(_nearest(members, k + 1), "node")
        best = F.slice(F.filter("near", lambda x: x["other"] != F.col("query_id")), 1, k)
        pairs = found.select("query_id", F.explode(best).alias("edge")).groupBy(
            "query_id", F.col("edge.other").alias("vec_id")).agg((-F.min("edge.far")).alias("score"))
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return pairs.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _with_itself(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, nodes = _matrix(batch.column(2), size), batch.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), _rows_to_lists(len(nodes), np.arange(len(nodes)), -_dots(vectors, vectors), nodes, 1)],
                ["node", "near"])
    return run


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    graph = NeighbourGraph(spark.read.parquet(f"{root}/embeddings.parquet"))
    return graph.search(F.col("id") % 20 == 0)
