"""Approximate nearest neighbours by cosine, over a few stable projections.

Unit vectors are projected on ``DIMS`` Gaussian directions.  The projections are
2-stable: over the choice of directions, the squared projected distance of two
vectors, divided by their true squared distance, is chi-square distributed with
``DIMS`` degrees of freedom.  So a kd-tree over the projected points can hand out
neighbours by growing projected distance, each is verified on the original vectors,
and the search ends once a vector nearer than the worst one kept would, with
probability ``recall``, have come up already.

The tree's upper levels split the table into cells, searched by separate tasks: a
query first visits its own cell, then those its stopping radius still reaches.  The
splits are fitted on up to ``SAMPLE`` vectors; every vector is indexed.

Equal vectors are indexed once, with their smallest ids, so large groups of copies
do not fill a cell.  Vectors that are null, zero, of another length than most, or
hold null or non-finite components take no part, nor do rows without an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventwatch.llm.links import checkpointed

DIMS = 8
SEED = 7
SAMPLE = 20_000
CELL_ROWS = 8192
LEAF_ROWS = 32
RECALL = 0.95

FOUND_SCHEMA = "point long, cell int, bound double, near long, score double"


def chi_square_quantile(p: float, dims: int) -> float:
    """The value that a chi-square variable of even ``dims`` stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        mid = (low + high) / 2
        terms = np.cumprod([1.0, *[mid / 2 / i for i in range(1, dims // 2)]])
        low, high = (mid, high) if 1 - np.exp(-mid / 2) * terms.sum() < p else (low, mid)
    return high


class Boxes:
    """A kd-tree's leaves: their points, and the boxes that bound them."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        leaves, stack = [], [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            if len(rows) <= leaf_rows:
                leaves.append(rows)
                continue
            axis = np.argmax(np.ptp(points[rows], axis=0))
            half = len(rows) // 2
            order = np.argpartition(points[rows, axis], half)
            stack += [rows[order[half:]], rows[order[:half]]]
        self.leaves = leaves
        self.low = np.stack([points[rows].min(0) for rows in leaves])
        self.high = np.stack([points[rows].max(0) for rows in leaves])

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from ``point`` to each leaf's box."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(1)


def search(index: Boxes, projected: np.ndarray, vectors: np.ndarray, query: np.ndarray,
           query_projected: np.ndarray, k: int, bound: float, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the ``k`` nearest vectors found, and their cosines.

    Leaves come up by projected distance.  ``bound`` is a squared distance within
    which ``k`` neighbours are known already.
    """
    rows, scores = np.empty(0, np.int64), np.empty(0)
    distances = index.distances(query_projected)
    for leaf in np.argsort(distances, kind="stable"):
        if distances[leaf] > limit * bound:
            break
        near = index.leaves[leaf]
        rows = np.concatenate([rows, near])
        scores = np.concatenate([scores, vectors[near] @ query])
        if len(rows) > k:
            best = np.argpartition(-scores, k - 1)[:k]
            rows, scores = rows[best], scores[best]
        if len(rows) == k:
            bound = min(bound, max(0.0, 2 - 2 * scores.min()))
    return rows, scores


def nearest(vectors: DataFrame, is_query, k: int = 5, recall: float = RECALL,
            cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` nearest rows of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    them.  A query is not its own neighbour.  Ties go to the smaller id.
    """
    rows = _usable(vectors, is_query)
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    members = (rows.withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1)
               .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    asked = rows.where("asked").select("embedding").distinct().withColumn("asked", F.lit(True))
    points = checkpointed(members.join(asked, "embedding", "left").select(
        F.monotonically_increasing_id().alias("point"), "ids", "embedding",
        F.coalesce("asked", F.lit(False)).alias("asked")))

    total = points.count()
    if not total:
        return points.select(*[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("query_id", "long"), ("rank", "int"), ("vec_id", "long"), ("score", "double"))]).limit(0)
    sample = np.stack(points.select("embedding").sample(min(1.0, 0.8 * SAMPLE / total), SEED)
                      .limit(SAMPLE).toPandas()["embedding"].tolist() or
                      points.select("embedding").limit(1).toPandas()["embedding"].tolist())
    directions = np.random.default_rng(SEED).standard_normal((sample.shape[1], DIMS))
    split = Boxes(_unit(sample) @ directions, max(1, len(sample) * cell_rows // total))
    # a cell's box covers its sampled points; a vector belongs to the cell whose box is nearest
    limit = chi_square_quantile(recall, DIMS)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                projected = _unit(np.stack(batch["embedding"])) @ directions
                yield batch.assign(cell=[int(np.argmin(split.distances(p))) for p in projected])

    placed = checkpointed(points.mapInPandas(
        assign, "point long, ids array<long>, embedding array<double>, asked boolean, cell int"))

    def within(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(candidates) or not len(queries):
            return pd.DataFrame({"point": [], "cell": [], "bound": [], "near": [], "score": []})
        units, asked_units = _unit(np.stack(candidates["embedding"])), _unit(np.stack(queries["embedding"]))
        projected, index = units @ directions, None
        index = Boxes(projected, LEAF_ROWS)
        found = []
        for point, cell, bound, query in zip(queries["point"], queries["cell"], queries["bound"], asked_units):
            near, scores = search(index, projected, units, query, query @ directions, k + 1, bound, limit)
            found.append(pd.DataFrame({"point": point, "cell": cell, "bound": bound,
                                       "near": candidates["point"].to_numpy()[near], "score": scores}))
        return pd.concat(found)

    def visit(queries: DataFrame) -> DataFrame:
        return (placed.select("cell", "point", "embedding").groupBy("cell")
                .cogroup(queries.select("cell", "point", "embedding", "bound").groupBy("cell"))
                .applyInPandas(lambda left, right: within(left, right), FOUND_SCHEMA))

    queries = placed.where("asked")
    home = checkpointed(visit(queries.withColumn("bound", F.lit(4.0))))
    reach = home.groupBy("point").agg(F.when(F.count("*") > k, F.greatest(
        F.lit(0.0), 2 - 2 * F.min("score"))).otherwise(4.0).alias("bound"))

    def other_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                projected = _unit(np.stack(batch["embedding"])) @ directions
                cells = [np.flatnonzero(spread.distances(p) <= limit * bound)
                         for p, bound in zip(projected, batch["bound"])]
                yield (batch.assign(to=cells).explode("to").dropna(subset=["to"])
                       .query("to != cell")[["to", "point", "embedding", "bound"]]
                       .rename(columns={"to": "cell"}).astype({"cell": "int32"}))

    spread = _cell_boxes(placed, directions, len(split.leaves))
    others = queries.join(reach, "point").select("cell", "point", "embedding", "bound").mapInPandas(
        other_cells, "cell int, point long, embedding array<double>, bound double")
    found = home.unionByName(visit(others)).select("point", "near")

    return _ranked(found, placed, rows, k)


def _ranked(found: DataFrame, placed: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """From neighbouring vectors to rows: expand copies, leave the query out, rank."""
    query, other = placed.select("point", F.col("embedding").alias("q")), placed.select(
        F.col("point").alias("near"), "ids", F.col("embedding").alias("v"))

    def dot(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    by_score = Window.partitionBy("q").orderBy(F.desc("score"), "vec_id")
    near = (found.join(query, "point").join(other, "near")
            .withColumn("score", dot("q", "v") / F.sqrt(dot("q", "q") * dot("v", "v")))
            .select("q", "score", F.explode("ids").alias("vec_id"))
            .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k + 1))
    near = near.groupBy("q").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("near"))
    asked = rows.where("asked").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("q"))
    kept = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asked.join(near, "q").select("query_id", F.posexplode(kept).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"),
                    (-F.col("hit.minus")).alias("score")))


def _usable(vectors: DataFrame, is_query) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                          is_query.alias("asked")).where("vec_id is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = checkpointed(rows.where(finite & F.exists("embedding", lambda x: x != 0)))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps tiny and huge ones in range
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cell_boxes(placed: DataFrame, directions: np.ndarray, cells: int) -> Boxes:
    """The boxes that bound all points of each cell; a cell without points is never reached."""

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                projected = _unit(np.stack(batch["embedding"])) @ directions
                for cell, rows in batch.groupby("cell").indices.items():
                    yield pd.DataFrame({"cell": [cell], "low": [projected[rows].min(0)],
                                        "high": [projected[rows].max(0)]})

    each = [f(F.col(side)[i]).alias(f"{side}{i}") for side, f in (("low", F.min), ("high", F.max))
            for i in range(DIMS)]
    found = placed.select("cell", "embedding").mapInPandas(
        bounds, "cell int, low array<double>, high array<double>").groupBy("cell").agg(*each).toPandas()
    boxes = Boxes.__new__(Boxes)
    boxes.low = np.full((cells, DIMS), np.inf)
    boxes.high = np.full((cells, DIMS), np.inf)
    boxes.low[found["cell"]] = found[[f"low{i}" for i in range(DIMS)]]
    boxes.high[found["cell"]] = found[[f"high{i}" for i in range(DIMS)]]
    return boxes
