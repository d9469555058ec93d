"""PCA whitening: project embeddings onto their principal components, giving uncorrelated unit-variance coordinates.

Vectors are quantized to integers so that sums are exact and duplicates compare equal. Points are deduplicated
before fitting, so a heavily repeated vector doesn't bias the components. Spark aggregates the covariance matrix,
whose size depends only on the dimension, and :mod:`citelake.llm.spectrum` computes its leading eigenvectors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    floor,
    forall,
    from_json,
    lit,
    posexplode,
    try_add,
    try_multiply,
    zeroifnull,
    zip_with,
)

from citelake import scratch
from citelake.llm.rows import deduplicate_by_key
from citelake.llm.spectrum import leading_eigenpairs
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)


def quantize_embeddings(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to a ``point`` of longs, ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite element are dropped. Rows are deduplicated
    by id, and other columns are ignored. Values outside the range of a long are clipped.
    """
    vectors_df = deduplicate_by_key(
        embeddings_df,
        "vec_id",
        col("embedding").cast("array<double>").alias("embedding"),
    )
    valid_df = vectors_df.filter(forall("embedding", lambda x: F.abs(x) < float("inf")))
    return valid_df.select(
        "vec_id", F.transform("embedding", lambda x: floor(scale * x)).alias("point")
    )


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` distinct points, with their exact per-dimension ``sums``.

    ``axes`` has one column per component, in descending order of ``variances``. ``identity_error`` is the maximum
    absolute difference between the identity matrix and the whitened covariance, measured in a separate pass.
    A zero-variance component always has coordinate 0 and is excluded from that error.
    """

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @classmethod
    def fit(cls, points_df: DataFrame, components: int = 4) -> "Whitening":
        """Fit on the distinct points from :func:`quantize_embeddings`, capping ``components`` at the dimension.

        Points are zero-padded to the longest length. Empty input gives a model with no components.
        """
        if components < 1:
            raise ValueError("components must be positive")
        staged = scratch.StagedTable(
            points_df.select("point").distinct(), "distinct-points", count=F.count("*")
        )
        distinct_df = staged.read(points_df.sparkSession)
        count = staged.totals["count"]
        sums_df = (
            distinct_df.select(posexplode("point"))
            .groupBy("pos")
            .agg(F.sum(col("col").cast("decimal(28,0)")))
        )
        sums = [int(total) for _, total in sorted(sums_df.collect())]
        mean, num_dims = _mean(sums, count), len(sums)

        covariance = _covariance(
            distinct_df,
            count,
            num_dims,
            lambda batch: _to_dense_matrix(batch, num_dims) - mean,
        )
        variances, axes = leading_eigenpairs(covariance, min(components, num_dims))
        projection = _scale_axes(axes, variances)[:, variances > 0]
        whitened_cov = _covariance(
            distinct_df,
            count,
            projection.shape[1],
            lambda batch: (_to_dense_matrix(batch, num_dims) - mean) @ projection,
        )
        error = np.abs(whitened_cov - np.eye(len(whitened_cov))).max(initial=0)
        return cls(
            count, sums, axes, variances, float(covariance.trace()), float(error)
        )

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component; 0 if all points are equal."""
        return self.variances / (self.total_variance or 1)

    def transform(self, points_df: DataFrame) -> DataFrame:
        """Add or replace the ``whitened`` coordinates column. Also works on points not seen during fitting.

        Dimensions beyond those of the training data are ignored.
        """
        model = _mean(self.sums, self.count), _scale_axes(self.axes, self.variances)
        broadcast_model = points_df.sparkSession.sparkContext.broadcast(model)

        @arrow_udf("array<double>")
        def whiten(batch: pa.Array) -> pa.Array:
            mean, projection = broadcast_model.value
            coordinates = (_to_dense_matrix(batch, len(mean)) - mean) @ projection
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * projection.shape[1], coordinates.ravel()
            )

        return points_df.withColumn("whitened", whiten("point"))

    def deviation(self) -> Column:
        """Return a point's squared distance from the mean times ``count`` squared, as an exact long (null on overflow)."""
        decimal_type = "decimal(38,0)"
        sums = from_json(lit(str(self.sums)), f"array<{decimal_type}>")

        def scaled_diff(value: Column, total: Column) -> Column:
            return (
                zeroifnull(value).cast(decimal_type) * self.count - zeroifnull(total)
            ).try_cast("long")

        diffs = zip_with("point", sums, scaled_diff)
        return aggregate(
            diffs, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
        )


def _covariance(
    points_df: DataFrame,
    count: int,
    num_dims: int,
    centre_fn: Callable[[pa.Array], np.ndarray],
) -> np.ndarray:
    """Compute the covariance matrix of the ``num_dims`` centred coordinates. Each task shuffles one partial matrix."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((num_dims, num_dims))
        for batch in batches:
            coordinates = centre_fn(batch["point"])
            partial_sum += coordinates.T @ coordinates
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "product": partial_sum.ravel()}
        )

    cell_sums = (
        points_df.mapInArrow(sum_outer_products, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    matrix = np.zeros((num_dims, num_dims))
    matrix.put(cell_sums[0].to_numpy(), cell_sums[1].to_numpy())
    return matrix / max(count, 1)


def _to_dense_matrix(points: pa.Array, num_dims: int) -> np.ndarray:
    lengths = points.value_lengths().to_numpy()
    matrix = np.zeros((len(points), lengths.max(initial=num_dims)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = points.flatten().to_numpy()
    return matrix[:, :num_dims]


def _mean(sums: list[int], count: int) -> np.ndarray:
    return np.array([total / count for total in sums])


def _scale_axes(axes: np.ndarray, variances: np.ndarray) -> np.ndarray:
    return axes / np.sqrt(np.where(variances > 0, variances, np.inf))
