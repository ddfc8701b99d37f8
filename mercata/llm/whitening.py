"""Whiten embedding vectors: uncorrelated components of unit variance.

Vectors are first put on an integer grid, so that equal vectors are found and
all sums are exact. Equal vectors form one group; only the different ones are
measured and projected, weighted by their number of copies or by one each.
Tasks return sums for each dimension, then products for each pair of
dimensions after the mean is taken off, and these small tables alone reach
the driver, which finds the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.storage import stored
from mercata.sources.tables import read_table

COMPONENTS = 32
# Cells per unit, and what is added so that ordinary cells are positive.
GRID, OFFSET = 64, 1_000_000
# A vector with more than this share of all rows is hot; there are fewer than 1 / HOT_SHARE of them.
HOT_SHARE = 0.001
# Variances below this share of the largest are rounding errors.
NO_VARIANCE = 1e-13


def grid_vectors(rows: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Rows (vec_id, cells): the vector's cells on the grid, as little-endian 64-bit numbers.

    Rows without a vector and vectors with null or non-finite entries are left
    out.
    """
    def finite(entry):
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))

    values = F.col(vector).cast("array<double>")
    usable = (rows.select(F.col(key).alias("vec_id"), values.alias("entries"))
              .where(F.col("entries").isNotNull() & F.forall("entries", finite)))
    key_type = usable.schema["vec_id"].dataType.simpleString()

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column(1)
            grid = np.floor(GRID * entries.flatten().to_numpy(zero_copy_only=False)).astype("<i8") + OFFSET
            ends = np.cumsum(entries.value_lengths().to_numpy(zero_copy_only=False))
            packed = [part.tobytes() for part in np.split(grid, ends[:-1])] if len(ends) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["vec_id", "cells"])

    return usable.mapInArrow(cells, f"vec_id {key_type}, cells binary")


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with its vectors as a matrix and their weights (columns cells and weight)."""
    for batch in batches:
        if batch.num_rows:
            cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), "<i8").reshape(-1, dims)
            yield batch, cells, batch.column("weight").to_numpy()


def _summed(vectors: DataFrame, dims: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of what ``part`` makes of a block: one row of numbers for each dimension or component."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, cells, weights in _blocks(batches, dims):
            own = part(cells, weights)
            total = own if total is None else total + own
        if total is not None:
            place = np.arange(total.size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], ["place", "value"])

    rows = (vectors.select("cells", "weight").mapInArrow(sums, f"place int, value {kind}")
            .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect())
    return np.array([row["value"] for row in rows])


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: the fit list's size and sums, and the components by falling variance.

    ``axes`` has a unit vector per column, ``variances`` their variances and
    ``total`` the sum of all variances.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def apart(self, cells: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, exact."""
        return self.count * cells - self.sums

    def whitened(self, cells: np.ndarray) -> np.ndarray:
        """Projections scaled to unit variance; NaN for components without variance."""
        scale = np.where(self.variances > NO_VARIANCE * max(self.total, 1e-300), self.variances, np.nan)
        return self.apart(cells) / self.count @ self.axes / np.sqrt(scale)


def fit_whitening(vectors: DataFrame, dims: int, components: int = COMPONENTS) -> Whitening:
    """Fit on different vectors with weights (columns cells and weight), at least one."""
    count = vectors.agg(F.sum("weight")).first()[0]
    sums = _summed(vectors, dims, lambda cells, weights: weights @ cells, "long")
    mean_only = Whitening(count, sums, np.eye(dims), np.ones(dims), 1.0)

    def products(cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = mean_only.apart(cells) / count
        return (centred * weights[:, None]).T @ centred

    covariance = _summed(vectors, dims, products, "double").reshape(dims, dims) / count
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    falling = np.argsort(-variances, kind="stable")[:components]
    return Whitening(count, sums, axes[:, falling], np.maximum(variances[falling], 0), float(np.trace(covariance)))


def identity_error(vectors: DataFrame, dims: int, fitted: Whitening) -> float:
    """Largest absolute difference between the whitened vectors' covariance and the identity.

    Components without variance are left out.
    """
    def moments(cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        points = np.hstack([np.ones((len(cells), 1)), np.nan_to_num(fitted.whitened(cells))])
        return (points * weights[:, None]).T @ points

    size = len(fitted.variances) + 1
    table = _summed(vectors, dims, moments, "double").reshape(size, size) / fitted.count
    # The mean is zero but for rounding, so taking it off afterwards loses nothing.
    covariance = table[1:, 1:] - np.outer(table[0, 1:], table[0, 1:])
    varied = np.diag(covariance) > 0.5
    return float(np.abs(covariance - np.eye(size - 1))[np.ix_(varied, varied)].max(initial=0))


def whiten_vectors(rows: DataFrame, components: int = COMPONENTS, count_copies: bool = True, vector: str = "embedding",
                   key: str = "vec_id") -> DataFrame:
    """One row per usable vector, with the fit beside it.

    Columns: vec_id, n (weight of the fit list), deviation (exact sum of the
    squares of n times the distance from the mean, in grid cells), whitened
    and explained (arrays by component, at most ``components``, by falling
    variance) and identity_error. With ``count_copies`` a vector weighs as
    many as its copies, else equal vectors weigh one together.

    Rows whose vector is null or holds null or non-finite entries are left
    out. All others must have the same number of entries, and their cells
    times the number of rows must fit into 64 bits. Repeated ids keep a row
    each. In a component without variance, as for a single vector, whitened is
    null. Empty tables give no rows. Other columns are not read.
    """
    spark = rows.sparkSession
    gridded = stored(grid_vectors(rows, vector, key), "grid-vectors")
    groups = stored(gridded.groupBy("cells").agg(F.count(F.lit(1)).alias("copies"))
                    .withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")), "vector-groups")
    sizes = groups.agg(F.min(F.length("cells")).alias("least"), F.max(F.length("cells")).alias("most"),
                       F.sum("copies").alias("rows")).first()
    if sizes["least"] != sizes["most"]:
        raise ValueError(f"vectors have {sizes['least'] // 8} to {sizes['most'] // 8} entries, not one number of them")
    key_type = gridded.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {key_type}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, "
              "identity_error double")
    if not sizes["most"]:
        return spark.createDataFrame([], schema)
    dims = sizes["most"] // 8
    fitted = fit_whitening(groups, dims, components)
    error = identity_error(groups, dims, fitted)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cells, _ in _blocks(batches, dims):
            apart = fitted.apart(cells)
            if float(np.abs(apart).max()) ** 2 * dims >= 2.0 ** 63:
                apart = apart.astype(object)
            points = pa.array(fitted.whitened(cells).ravel(), from_pandas=True)
            ends = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * len(fitted.variances))
            yield pa.RecordBatch.from_arrays(
                [batch.column("cells"), batch.column("copies"), pa.array([str(d) for d in (apart * apart).sum(axis=1)]),
                 pa.ListArray.from_arrays(ends, points)], ["cells", "copies", "deviation", "whitened"])

    points = stored(groups.mapInArrow(projected, "cells binary, copies long, deviation string, whitened array<double>"),
                    "whitened-vectors")
    hot = F.col("copies") > HOT_SHARE * sizes["rows"]
    # Fewer than 1 / HOT_SHARE vectors are hot, whatever the number of rows; the others have few rows each.
    few = F.broadcast(points.where(hot).withColumnRenamed("cells", "hot_cells"))
    marked = gridded.join(few, F.col("cells") == F.col("hot_cells"), "left")
    columns = ["vec_id", "deviation", "whitened"]
    joined = (marked.where("hot_cells IS NOT NULL").select(columns)
              .unionByName(marked.where("hot_cells IS NULL").select("vec_id", "cells")
                           .join(points.where(~hot), "cells").select(columns)))
    explained = (fitted.variances / fitted.total).tolist() if fitted.total else [None] * len(fitted.variances)
    return joined.select("vec_id", F.lit(fitted.count).cast("long").alias("n"),
                         F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
                         F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
                         F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, one row for each vector and component."""
    whitened = whiten_vectors(read_table(spark, folder, "embeddings"))
    return (whitened.select("*", F.posexplode("whitened").alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
                    F.col("value").alias("whitened"), F.get("explained", "place").alias("explained"), "identity_error"))
