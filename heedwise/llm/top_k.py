"""Exact top-k inner products without random access (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms
for Middleware", 2003).

Candidates are cut into blocks by falling norm. All queries search the first block, which gives each a floor: the
score that it already has k times. No inner product exceeds the product of the norms, so a query then visits only the
blocks that could reach its floor. If all norms are alike, that is every block.

A task takes its block part by part, raising the floors as it goes. A part is one sorted list per dimension, read from
both ends inwards, since a query's weights may have either sign. Whatever has not been read yet lies between the two
cursors, which bounds every score from below and above. A query stops reading once no outsider's upper bound reaches
its floor and the lower bound of its k-th candidate. Only those few scores are then resolved.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedwise.operators.groups import top_n_per_group, with_row_number
from heedwise.operators.joins import prepare_lookup
from heedwise.session import get_task_count
from heedwise.workspace import spill

CANDIDATES_PER_BLOCK = 65_536
QUERIES_PER_BLOCK = 131_072
CANDIDATES_AT_ONCE = 4096
QUERIES_PER_BATCH = 128

_LONG = np.iinfo(np.int64)
_NO_THRESHOLD = _LONG.min

# Norms are rounded up by this factor, which is far more than floating point can lose.
_NORM_SAFETY_FACTOR = 1 + 1e-9
_TOP_K_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(
    rows: DataFrame, scale: int, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``vec_id`` and, as ``vector``, the integers ``floor(scale * x)`` of every usable row.

    A row is unusable if its id or vector is null, or if a component is null or not finite. An integer beyond
    64 bits counts as the nearest that fits. Of rows that share an id, the greatest vector counts. Other
    columns are ignored, whatever their names.
    """
    given = rows.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(vector).cast("array<double>").alias("x"),
    )
    usable = given.filter(
        F.col("vec_id").isNotNull() & F.forall("x", lambda x: F.abs(x) < math.inf)
    )
    return spill(
        usable.groupBy("vec_id").agg(
            F.max(F.transform("x", lambda x: F.floor(x * scale))).alias("vector")
        )
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Each query's ``k`` best candidates other than its own id: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs come from :func:`quantized`. Ties go to the smaller id, and a query with fewer candidates gets
    them all. A shorter vector counts as padded with zeros, and a score beyond 64 bits as the nearest that fits.
    If either table is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    rows, _ = _plan_blocks(queries, QUERIES_PER_BATCH, queries_per_block)
    columns, column_size = _plan_blocks(
        candidates, CANDIDATES_AT_ONCE, candidates_per_block
    )
    blocks = _assign_blocks(
        with_norms(candidates), -F.col("norm"), "column", column_size
    )

    def best(winners: DataFrame) -> DataFrame:
        ranked = top_n_per_group(
            winners, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    asked = with_norms(queries)
    first = {"row": F.pmod(F.hash("vec_id"), F.lit(rows)), "column": F.lit(0)}
    first_block = blocks.filter("column = 0").withColumn(
        "row", F.explode(F.sequence(F.lit(0), F.lit(rows - 1)))
    )
    leading = spill(
        best(
            _search(
                asked.withColumns(first | {"floor": F.lit(_NO_THRESHOLD)}),
                first_block,
                k,
                rows,
            )
        )
    )
    if columns == 1:
        return leading

    floors = leading.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    floored = asked.join(floors, "vec_id", "left").withColumn(
        "floor", F.ifnull("floor", F.lit(_NO_THRESHOLD))
    )
    tiles = worthwhile_tiles(floored, blocks.filter("column > 0"), queries_per_block)
    return best(leading.drop("rank").unionByName(_search(*tiles, k, rows * columns)))


def with_norms(vectors: DataFrame) -> DataFrame:
    squares = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    return vectors.select(
        "vec_id", "vector", (F.sqrt(squares) * _NORM_SAFETY_FACTOR).alias("norm")
    )


def worthwhile_tiles(
    queries: DataFrame, blocks: DataFrame, row_size: int
) -> tuple[DataFrame, DataFrame]:
    """The queries and the candidates, each once for every tile (``row``, ``column``) in which they have to meet.

    Queries are put into rows by the norm that a candidate needs to reach their ``floor``. A row then meets the first
    so many columns, and a column the first so many rows, which one sort of the blocks' bounds tells.
    """
    needed = F.when(F.col("floor") > 0, F.col("floor") / F.col("norm")).otherwise(0.0)
    queries = _assign_blocks(
        queries.withColumn("needed", needed), F.col("needed"), "row", row_size
    )
    bounds = blocks.groupBy("column").agg(F.max("norm").alias("bound"))
    bounds = bounds.unionByName(
        queries.groupBy("row").agg(F.min("needed").alias("bound")),
        allowMissingColumns=True,
    )
    reach = {
        "last_row": F.max("row").over(Window.orderBy("bound")),
        "last_column": F.max("column").over(Window.orderBy(F.desc("bound"))),
    }
    reaches = spill(bounds.withColumns(reach))

    def repeated(vectors: DataFrame, own: str, other: str, first: int) -> DataFrame:
        reaching = vectors.join(
            prepare_lookup(reaches.select(own, F.col(f"last_{other}").alias(other))),
            own,
        )
        return reaching.withColumn(other, F.explode(F.sequence(F.lit(first), other)))

    return repeated(queries, "row", "column", 1), repeated(blocks, "column", "row", 0)


def _plan_blocks(vectors: DataFrame, worthwhile: int, most: int) -> tuple[int, int]:
    """The number and size of blocks that hold at ``most`` so many, and use all cores while that is ``worthwhile``."""
    count = max(vectors.count(), 1)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(count / most), min(count // worthwhile, cores))
    return blocks, math.ceil(count / blocks)


def _assign_blocks(
    vectors: DataFrame, order: Column, name: str, size: int
) -> DataFrame:
    return with_row_number(vectors, name, [order, "vec_id"]).withColumn(
        name, F.expr(f"int((`{name}` - 1) DIV {size})")
    )


def _search(queries: DataFrame, candidates: DataFrame, k: int, tiles: int) -> DataFrame:
    def search(asked: pa.Table, searched: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_search_tile(asked, searched, k), _TOP_K_SCHEMA)

    tasks = get_task_count(queries.sparkSession, tiles)
    left, right = (
        side.toDF(*side.columns).repartition(tasks, "row", "column")
        for side in (queries, candidates)
    )
    tiled = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    return tiled.applyInArrow(search, "query_id long, vec_id long, score long")


class SortedLists:
    """A block of candidates as one sorted list per dimension, and what reading them has revealed so far."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._owners = vectors.argsort(axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._owners, axis=0)
        self._reader = self._read()
        self._steps: list[np.ndarray] = []

    def ranges(self, step: int) -> np.ndarray:
        """Each candidate's least possible components, then its greatest, after so many steps of reading."""
        while len(self._steps) <= step:
            self._steps.append(next(self._reader))
        return self._steps[step]

    def _read(self) -> Iterator[np.ndarray]:
        """Each step moves both cursors over three eighths of what lies between them."""
        seen = np.zeros_like(self._values)
        is_seen = np.zeros(self._values.shape, bool)
        low, high = 0, len(seen)
        while low < high:
            stride = math.ceil((high - low) * 3 / 8)
            for entries in (slice(low, low + stride), slice(high - stride, high)):
                np.put_along_axis(
                    seen, self._owners[entries], self._values[entries], axis=0
                )
                np.put_along_axis(is_seen, self._owners[entries], True, axis=0)
            low, high = low + stride, high - stride
            yield np.hstack(
                [
                    np.where(is_seen, seen, cursor)
                    for cursor in (self._values[low - 1], self._values[high])
                ]
            )


def search_sorted_lists(
    lists: SortedLists,
    queries: np.ndarray,
    k: int,
    floors: np.ndarray | float = -math.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """The positions of each query's ``k`` best candidates, and the step at which it could stop reading.

    Where fewer can reach the query's floor, the remaining positions are -1.
    """
    gains = np.maximum(queries, 0)
    losses = np.minimum(queries, 0)
    floors = np.broadcast_to(floors, len(queries))
    pessimist = np.hstack([gains, losses])
    optimist = np.hstack([losses, gains])
    winners = np.full((len(queries), k), -1)
    stops = np.empty(len(queries), np.intp)
    reading, alive, step = np.arange(len(queries)), np.arange(len(lists.ranges(0))), 0
    while len(reading):
        # Scaled scores minus the position never tie, and prefer the earlier candidate.
        ranges = lists.ranges(step)[alive].T * len(alive)
        lower, upper = (
            weights[reading] @ ranges - np.arange(len(alive))
            for weights in (pessimist, optimist)
        )
        contends = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
        contends &= upper > (floors[reading, None] - 1) * len(alive)
        done = np.count_nonzero(contends, axis=1) <= k
        settled, contender = np.nonzero(contends[done])
        winners[
            reading[done][settled],
            np.arange(len(settled)) - settled.searchsorted(settled),
        ] = alive[contender]
        stops[reading[done]] = step
        reading, alive, step = (
            reading[~done],
            alive[contends[~done].any(axis=0)],
            step + 1,
        )
    return winners, stops


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(queries):
        return
    query_ids = queries["vec_id"].to_numpy()
    norms = queries["norm"].to_numpy()
    leading = queries["floor"].to_numpy()[:, None].repeat(k, axis=1)
    candidates = candidates.sort_by([("norm", "descending")])
    for first in range(0, len(candidates), CANDIDATES_AT_ONCE):
        part = candidates.slice(first, CANDIDATES_AT_ONCE).sort_by("vec_id")
        hopeful = np.flatnonzero(norms * pc.max(part["norm"]).as_py() >= leading[:, 0])
        if not len(hopeful):
            return
        weights, vectors = _to_padded_matrices(queries["vector"], part["vector"])
        lists = SortedLists(vectors)
        part_ids = part["vec_id"].to_numpy()
        for some in np.array_split(
            hopeful, math.ceil(len(hopeful) / QUERIES_PER_BATCH)
        ):
            floors = np.where(
                leading[some, 0] == _NO_THRESHOLD,
                -math.inf,
                leading[some, 0].astype(weights.dtype),
            )
            # One winner more than asked for leaves room for the query's own row.
            winners, _ = search_sorted_lists(
                lists, weights[some], min(k + 1, len(vectors)), floors
            )
            scores = (
                (vectors[winners] * weights[some, None])
                .sum(axis=2)
                .clip(_LONG.min, _LONG.max)
                .astype(np.int64)
            )
            asked, found = np.broadcast_arrays(query_ids[some, None], part_ids[winners])
            counts = (winners >= 0) & (asked != found)
            leading[some] = np.sort(
                np.hstack([leading[some], np.where(counts, scores, _NO_THRESHOLD)])
            )[:, -k:]
            yield pa.record_batch(
                [column[counts] for column in (asked, found, scores)], _TOP_K_SCHEMA
            )


def _to_padded_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Both sides padded to one width: as doubles if those hold every bound exactly, else as unbounded integers."""
    lengths = [pc.list_value_length(side).to_numpy() for side in (queries, candidates)]
    width = max(1, *(int(side.max()) for side in lengths))
    matrices = [np.zeros((len(side), width), np.int64) for side in lengths]
    for matrix, length, side in zip(matrices, lengths, (queries, candidates)):
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(side).to_numpy()
    largest_product = math.prod(
        max(int(matrix.max()), -int(matrix.min())) + 1 for matrix in matrices
    )
    largest_bound = largest_product * width * len(candidates)
    return tuple(
        matrix.astype(np.float64 if largest_bound < 2**53 else object)
        for matrix in matrices
    )
