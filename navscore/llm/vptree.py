"""Approximate nearest neighbours by vantage-point trees, one per shard.

Vectors are scaled to length one, where cosine and straight-line distance order
neighbours alike.  A tree node splits its vectors by their distance to a vantage
point, at the median.  A search skips the side that the triangle inequality
rules out: one that lies further from the query than the neighbours found so
far.  ``relax`` widens what counts as ruled out; 1 is exact search.

Scale: vectors are dealt into shards by a hash and queries into blocks.  One task
at a time holds one shard and one block, builds the shard's tree and sends back
the best few of each query.  The number of shards is limited, so that the copies
of the queries grow with the table and not with its square; only when a shard
would outgrow a task's memory are there more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navscore.llm.common import arrow_schema

LEAF = 128
SHARDS = 48  # more only where a shard would pass MOST_ROWS
MOST_ROWS = 131072
QUERIES_AT_ONCE = 4096
SLACK = 1e-6  # above the rounding error of a distance taken from a cosine


class Tree:
    """A vantage-point tree over unit vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        """A leaf is an array of rows; a node is (vantage row, radius, inner, outer)."""
        if len(rows) <= LEAF:
            return rows
        vantage, rest = rows[0], rows[1:]
        away = np.linalg.norm(self.vectors[rest] - self.vectors[vantage], axis=1)
        radius = float(np.median(away))
        inner = away < radius
        if not inner.any():  # half the vectors or more are copies: nothing to split by
            return rows
        return vantage, radius, self._build(rest[inner]), self._build(rest[~inner])

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of each query's ``k`` nearest but itself; -1 and -inf where there are fewer.

        Each query first goes down to the one leaf where it belongs, to learn how near its
        neighbours are at least.  Then all queries pass through the tree together, so that
        every node is visited once, and leave out the sides that lie further away.
        """
        best_ids = np.full((len(queries), k), -1, np.int64)
        best = np.full((len(queries), k), -np.inf)
        least = np.full(len(queries), -np.inf)

        def offer(active: np.ndarray, rows: np.ndarray) -> None:
            near = queries[active] @ self.vectors[rows].T
            # Most leaves hold nothing near enough for most queries.
            better = near.max(axis=1) >= np.maximum(best[active, -1], least[active]) - SLACK
            active = active[better]
            # Equal vectors must tie, so what the order of summation adds is rounded off.
            near = near[better].round(13)
            ids = np.broadcast_to(self.ids[rows], near.shape)
            near = np.concatenate([best[active], np.where(ids == query_ids[active, None], -np.inf, near)], axis=1)
            ids = np.concatenate([best_ids[active], ids], axis=1)
            order = np.lexsort((ids, -near), axis=1)[:, :k]
            best[active] = np.take_along_axis(near, order, axis=1)
            best_ids[active] = np.where(np.isinf(best[active]), -1, np.take_along_axis(ids, order, axis=1))

        def gaps(active: np.ndarray, vantage: int, radius: float) -> np.ndarray:
            cosines = queries[active] @ self.vectors[vantage]
            return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosines)) - radius

        def settle(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                for at in range(0, len(node), 4 * LEAF):
                    offer(active, node[at : at + 4 * LEAF])
                return
            vantage, radius, inner, outer = node
            within = gaps(active, vantage, radius) < 0
            settle(inner, active[within])
            settle(outer, active[~within])

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                settle(node, active)
                return
            vantage, radius, inner, outer = node
            offer(active, np.array([vantage]))
            gap = gaps(active, vantage, radius)
            for side, beyond in ((inner, gap), (outer, -gap)):
                reach = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * np.maximum(best[active, -1], least[active]))) + SLACK
                visit(side, active[beyond * relax <= reach])

        everyone = np.arange(len(queries))
        settle(self.root, everyone)
        least[:] = best[:, -1]
        best_ids[:], best[:] = -1, -np.inf
        visit(self.root, everyone)
        return best_ids, best


def _valid(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding, length`` without null, zero or non-finite vectors."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where("vec_id is not null and embedding is not null").where(~bad).select("vec_id", "embedding")
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return rows.withColumn("length", F.sqrt(squares)).where("length > 0")


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their unit vectors."""
    rows = rows.sort_by("vec_id").combine_chunks()
    vectors = rows["embedding"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(rows), -1)
    return rows["vec_id"].to_numpy().astype(np.int64), vectors / rows["length"].to_numpy()[:, None]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0, shard_rows: int = 8192, block_rows: int = 65536
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries``, by cosine.

    Both tables hold ``vec_id, embedding`` of one dimension.  Returns ``query_id,
    rank, vec_id, score``, nearest first, equal scores by smaller ``vec_id``; a
    row is not its own neighbour.  Vectors that are null, zero, or hold null or
    non-finite components take no part; fewer than ``k`` candidates give fewer
    rows; other columns are ignored.  Shards of about ``shard_rows`` are made
    larger where there would be more than ``SHARDS``.
    """
    rows = vectors.count()
    shards = max(min(rows // shard_rows, SHARDS - 1), rows // MOST_ROWS) + 1
    blocks = queries.count() // block_rows + 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Each row in one part of its own table, once for every part of the other."""
        part = F.pmod(F.xxhash64(F.lit(own), "vec_id"), F.lit(parts)).cast("int")
        all_others = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return _valid(df).select("*", part.alias(own), all_others.alias(other))

    out = arrow_schema(vectors.sparkSession, "query_id bigint, vec_id bigint, score double")

    def search(members: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(members) or not len(asking):
            return out.empty_table()
        tree = Tree(*_arrays(members))
        ids, unit = _arrays(asking)
        found = []
        for start in range(0, len(ids), QUERIES_AT_ONCE):
            own, asked = ids[start : start + QUERIES_AT_ONCE], unit[start : start + QUERIES_AT_ONCE]
            near_ids, cosines = tree.search(asked, own, k, relax)
            at, column = np.nonzero(np.isfinite(cosines))
            near = near_ids[at, column]
            # Each pair on its own, so that equal vectors have equal scores in every shard.
            scores = (asked[at] * tree.vectors[np.searchsorted(tree.ids, near)]).sum(axis=1)
            found.append(pa.table([own[at], near, scores], schema=out))
        return pa.concat_tables(found)

    pairs = dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    asked = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = pairs.cogroup(asked).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
