"""Approximate nearest neighbours by inner product, through a kd-tree over a few Gaussian projections.

One extra component puts all vectors on a sphere, where a larger inner product is a smaller distance. Gaussian
projections are 2-stable, so a squared projected distance divided by the true one is chi-square distributed. A query
verifies the tree's leaves in the order of their projected distance. It stops at the first that is so far away that a
vector better than its current last result would, with the wanted confidence, have been projected nearer (Sun et al.,
"SRS", VLDB 2014).

The top of the tree, fitted on a sample, cuts the table into cells; tasks build the rest for their cell. A query
searches its own cell first, and goes on only to the cells that the same test doesn't rule out. How much that saves
depends on the data: where the nearest vectors are hardly nearer than any others, the test holds late or never.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, size

from sectorpulse.llm.batches import blocks, map_batches
from sectorpulse.llm.kd_tree import KdTree
from sectorpulse.llm.tiles import Side, search_tiles
from sectorpulse.llm.vectors import (
    directions,
    to_matrix,
    l2_norm,
    paired_dot_products,
    sample,
    valid_vector_or_null,
)
from sectorpulse.operators.frames import top_n_per_group
from sectorpulse.scratch import materialize

# Cells are planned to hold this many vector components, and are split if they turn out to hold twice as many.
_CELL_COMPONENTS = 2**20
_SAMPLE_ROWS_PER_CELL = 16
_LEAF_ROWS = 128
_QUERIES_PER_TILE = 1024
_ROUNDING_TOLERANCE = 1e-9

_VECTOR_FIELDS = [("vector", pa.list_(pa.float64())), ("norm", pa.float64())]
_INDEX_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), *_VECTOR_FIELDS, ("cell", pa.int64())]
)
_PROBE_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        *_VECTOR_FIELDS,
        ("floor", pa.float64()),
        ("cell", pa.int64()),
    ]
)
_HIT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 20,
    confidence: float = 0.95,
    projections: int = 8,
    cell_rows: int | None = None,
    sample_rows: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """For each query, the ``count`` candidates with the largest inner product found, other than its own ``vec_id``.

    Both tables hold ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the exact
    ``score``; ties go to the smaller id. Each true neighbour is found with a probability of at least ``confidence``.
    Only the top of the tree is fitted on a sample, of ``sample_rows`` at most; every candidate is indexed.

    Rows without an id, and vectors that are null or zero or have a null or non-finite component or length, take no
    part. A repeated row counts once.
    """
    # Of equal vectors, only the smallest ids can ever win a tie. One more is needed in case it is the query itself.
    points = materialize(
        top_n_per_group(
            _select_valid_vectors(candidates), ["vector"], ["vec_id"], count + 1
        ),
        "points",
    )
    total, dimensions, radius = points.agg(
        F.count("*"), F.max(size("vector")), F.max("norm")
    ).first()
    axes = np.random.default_rng(seed).standard_normal(
        ((dimensions or 1) + 1, projections)
    )
    space = Projection(
        axes, radius or 1.0, chi_square_quantile(confidence, projections)
    )
    cell_rows = cell_rows or math.ceil(_CELL_COMPONENTS / space.dimensions)
    cells = min(math.ceil(total / cell_rows), sample_rows // _SAMPLE_ROWS_PER_CELL)
    top = KdTree.fit(
        space.of_points(
            sample(points, "vec_id", total, min(sample_rows, 1024 * cells), seed)
        ),
        cells,
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [*batch.columns, top.leaf_of(space.of_points(batch))]

    indexed = materialize(
        map_batches(points.drop("position"), place, _INDEX_SCHEMA), "index"
    )
    index = Side.of(indexed, "cell", "vec_id", 2 * cell_rows)

    def hits(asking: DataFrame, at_home: bool) -> DataFrame:
        visits = map_batches(
            asking, partial(_route_queries, space, top, at_home), _PROBE_SCHEMA
        )
        seekers = Side.of(visits, "cell", "query_id", _QUERIES_PER_TILE)
        return search_tiles(
            seekers, index, "cell", partial(search_cell, space, count), _HIT_SCHEMA
        )

    def best(found: DataFrame) -> DataFrame:
        return top_n_per_group(found, ["query_id"], [desc("score"), "vec_id"], count)

    asked = materialize(
        _select_valid_vectors(queries).withColumnRenamed("vec_id", "query_id"),
        "queries",
    )
    near = materialize(
        best(hits(asked.withColumn("floor", lit(-math.inf)), at_home=True)), "nearby"
    )
    floors = near.filter(col("position") == count).selectExpr(
        "query_id", "score AS floor"
    )
    further = hits(
        asked.join(floors, "query_id", "left").fillna(-math.inf, ["floor"]),
        at_home=False,
    )
    return best(near.drop("position").union(further)).selectExpr(
        "query_id", "position AS rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class Projection:
    """Random ``axes``, the length of the longest candidate, and the chi-square quantile of the stopping test."""

    axes: np.ndarray
    radius: float
    quantile: float

    @property
    def dimensions(self) -> int:
        """The components of the original vectors."""
        return len(self.axes) - 1

    def of_points(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Project candidates, after lifting them onto the unit sphere."""
        lift = np.sqrt(1 - (rows["norm"].to_numpy() / self.radius) ** 2)
        return (
            np.column_stack(
                [to_matrix(rows["vector"], self.dimensions) / self.radius, lift]
            )
            @ self.axes
        )

    def of_queries(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Project queries, which lie on that sphere's equator."""
        return directions(rows, self.dimensions) @ self.axes[:-1]

    def reach(self, floor: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """The squared projected distance at which queries stop, if only scores from ``floor`` on still matter."""
        return self.quantile * (
            2 - 2 * floor / norms / self.radius + _ROUNDING_TOLERANCE
        )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The value below which a chi-square variable stays with the given probability."""
    if not 0 < probability < 1:
        raise ValueError(f"The probability must lie between 0 and 1, got {probability}")
    shapes = degrees / 2 + np.arange(10 * degrees + 500)
    log_gammas = np.array([math.lgamma(shape + 1) for shape in shapes])
    low, high = 0.0, 4.0 * degrees + 100
    for _ in range(60):
        middle = (low + high) / 2
        below = np.exp(shapes * math.log(middle / 2) - middle / 2 - log_gammas).sum()
        low, high = (middle, high) if below < probability else (low, middle)
    return high


def search_cell(
    space: Projection, count: int, queries: pa.Table, points: pa.Table
) -> Iterator[list]:
    """Each query's best hits among points that are sorted by id, leaving out those below its ``floor``."""
    projected = space.of_points(points)
    tree = KdTree.fit(projected, len(points) // _LEAF_ROWS)
    leaf_of = tree.leaf_of(projected)
    leaves = [(leaf, np.flatnonzero(leaf_of == leaf)) for leaf in np.unique(leaf_of)]
    gaps = tree.squared_gaps(space.of_queries(queries))
    # Each query takes its nearest leaf, then the next two, four and so on, so that many can verify a leaf together.
    turns = np.log2(1 + gaps.argsort(axis=1).argsort(axis=1)).astype(int)
    results = _TopKResults(space.dimensions, count, queries, points)
    for turn in range(turns.max() + 1):
        for leaf, members in leaves:
            going_on = gaps[:, leaf] <= space.reach(results.floor, results.norms)
            visitors = np.flatnonzero((turns[:, leaf] == turn) & going_on)
            if len(visitors):
                results.verify(visitors, members, _ROUNDING_TOLERANCE * space.radius)
    query, place = np.nonzero(results.points >= 0)
    yield [
        results.query_ids[query],
        results.point_ids[results.points[query, place]],
        results.scores[query, place],
    ]


class _TopKResults:
    """The best ``points`` of each query so far, with their ``scores``."""

    def __init__(
        self, dimensions: int, count: int, queries: pa.Table, points: pa.Table
    ) -> None:
        self.query_ids = queries["query_id"].to_numpy()
        self.point_ids = points["vec_id"].to_numpy()
        self.asked = to_matrix(queries["vector"], dimensions)
        self.stored = to_matrix(points["vector"], dimensions)
        self.norms = queries["norm"].to_numpy()
        self.floor = queries["floor"].to_numpy().copy()
        self.points = np.full((len(queries), count), -1)
        self.scores = np.full((len(queries), count), -np.inf)

    def verify(
        self, visitors: np.ndarray, members: np.ndarray, tolerance: float
    ) -> None:
        """Score some points for some queries, and keep those that improve on the results."""
        rough = self.asked[visitors] @ self.stored[members].T
        promising = rough >= (self.floor - tolerance * self.norms)[visitors, None]
        rows, columns = np.nonzero(
            promising & (self.query_ids[visitors, None] != self.point_ids[members])
        )
        if not len(rows):
            return
        query, point = visitors[rows], members[columns]
        changed = np.unique(query)
        count = self.points.shape[1]
        score = np.append(
            paired_dot_products(self.asked, self.stored, query, point),
            self.scores[changed],
        )
        query = np.append(query, changed.repeat(count))
        point = np.append(point, self.points[changed])
        order = np.lexsort((point, -score, query))
        kept = order[np.searchsorted(query[order], changed)[:, None] + np.arange(count)]
        self.points[changed], self.scores[changed] = point[kept], score[kept]
        self.floor[changed] = np.maximum(self.floor[changed], self.scores[changed, -1])


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        col("vec_id").cast("bigint"), valid_vector_or_null().alias("vector")
    )
    return (
        vectors.dropna()
        .distinct()
        .withColumn("norm", l2_norm())
        .filter(col("norm") < math.inf)
    )


def _route_queries(
    space: Projection, top: KdTree, at_home: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Send each query to its own cell, or else to all other cells within its reach."""
    for batch in batches:
        for block in blocks(len(batch), _QUERIES_PER_TILE):
            queries = batch[block]
            projected = space.of_queries(queries)
            home = top.leaf_of(projected)[:, None] == np.arange(len(top.low))
            reach = space.reach(queries["floor"].to_numpy(), queries["norm"].to_numpy())
            query, cell = np.nonzero(
                home
                if at_home
                else ~home & (top.squared_gaps(projected) <= reach[:, None])
            )
            for some in blocks(len(query), 8 * _QUERIES_PER_TILE):
                yield [*queries.take(query[some]).columns, cell[some]]
