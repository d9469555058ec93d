"""Forecast each work's citation count for a given year.

Citations are dated by the year of the citing work. Features come from point-in-time snapshots taken at the
start of the forecast year and of a few preceding years. A ridge regression is trained on the earlier
snapshots, whose labels predate the forecast year, and is applied to the latest snapshot.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    struct,
    var_pop,
)

from citelake.operators.graph import build_dated_graph
from citelake.operators.relational import union_all, filter_not_null
from citelake.scratch import StagedTable

_RECENT_YEARS = 3
_L2_PENALTY = 1e-4
# Round coefficients so that floating-point summation order across partitions doesn't affect forecasts.
_DECIMALS = 6
_MAX_LOG_COUNT = 63 * math.log(2)


@dataclass(frozen=True)
class Forecast:
    """One year's predictions (``rows``), the model ``coefficients``, and whether the corpus covers that year."""

    rows: DataFrame
    coefficients: dict[str, float]
    is_testable: bool

    def errors(self) -> dict[str, float | None]:
        """Return the MSE in ``ln(1 + citations)`` of the forecast and of the last-year and best-constant baselines."""
        actual = log1p("actual_citations")
        mse_cols = {
            "forecast": avg((log1p("forecast") - actual) ** 2),
            "last_year": avg((log1p("last_year_citations") - actual) ** 2),
            "best_constant": var_pop(actual),
        }
        return (
            dict(zip(mse_cols, self.rows.agg(*mse_cols.values()).first()))
            if self.is_testable
            else dict.fromkeys(mse_cols)
        )


def forecast_citations(
    works: DataFrame, citations: DataFrame, year: int, training_years: int = 3
) -> Forecast:
    """Forecast citations in ``year`` for all earlier works, with no data leakage from that year or later.

    ``year`` may be beyond the end of the corpus. Without training data, this falls back to last year's count.
    """
    is_training = col("as_of") < year
    staged = StagedTable(
        snapshots(works, citations, range(year - training_years, year + 1)),
        "snapshots",
        examples=count_if(is_training),
    )
    snapshots_df = staged.read(works.sparkSession)
    features = _build_feature_columns()
    coefficients = (
        _fit_coefficients(snapshots_df.filter(is_training), features)
        if staged.totals["examples"]
        else {"last_year": 1.0}
    )
    log_forecast = sum(
        weight * features.get(name, lit(1.0)) for name, weight in coefficients.items()
    )
    forecast = expm1(least(greatest(log_forecast, lit(0.0)), lit(_MAX_LOG_COUNT)))
    predictions = snapshots_df.filter(~is_training).select(
        "work_id",
        "year",
        "past_citations",
        "last_year_citations",
        "actual_citations",
        forecast.alias("forecast"),
    )
    return Forecast(
        predictions, coefficients, not works.filter(col("year") == year).isEmpty()
    )


def snapshots(
    works: DataFrame, citations: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Snapshot each work at the start of each ``as_of`` year after publication, with that year's ``actual_citations``.

    All snapshots come from one aggregation, and partial aggregation reduces a highly cited work to one row per task.
    """
    dated_works = filter_not_null(works, "year")
    stack_expr = (
        "stack(2, cited_work_id, citing_year, NULL, citing_work_id, NULL, cited_year)"
    )
    events = build_dated_graph(dated_works, citations)[1].selectExpr(
        f"{stack_expr} AS (work_id, cited_in, cites_from)"
    )

    def build_snapshot(year: int) -> Column:
        cited_in = col("cited_in")
        return struct(
            lit(year).alias("as_of"),
            count_if(cited_in < year).alias("past_citations"),
            count_if(cited_in.between(year - _RECENT_YEARS, year - 1)).alias(
                "recent_citations"
            ),
            count_if(cited_in == year - 1).alias("last_year_citations"),
            count_if(col("cites_from") < year).alias("reference_count"),
            count_if(cited_in == year).alias("actual_citations"),
        )

    per_work = union_all([events, dated_works.select("work_id", "year")]).groupBy(
        "work_id"
    )
    aggregated = per_work.agg(
        F.max("year").alias("year"),
        array(*map(build_snapshot, years)).alias("standings"),
    )
    return aggregated.select("work_id", "year", inline("standings")).filter(
        "year < as_of"
    )


def _build_feature_columns() -> dict[str, Column]:
    """Build log count and age features. Two hinge terms allow a steeper slope, still linear, for highly cited works."""
    age = col("as_of").cast("double") - col("year")
    is_new = (age == 1).cast("double")
    is_linked = (col("past_citations") + col("reference_count") > 0).cast("double")
    log_last_year = log1p("last_year_citations")
    log_recent = log1p("recent_citations")
    return {
        "last_year": log_last_year,
        "recent": log_recent,
        "recent_over_two": greatest(log_recent - math.log1p(2), lit(0.0)),
        "recent_over_eight": greatest(log_recent - math.log1p(8), lit(0.0)),
        "past": log1p("past_citations"),
        "yearly_rate": log1p(col("past_citations") / age),
        "references": log1p("reference_count"),
        "age": log(age),
        "new": is_new,
        "new_and_cited": is_new * log_last_year,
        "linked": is_linked,
        "linked_and_young": is_linked / age,
    }


def _fit_coefficients(
    examples: DataFrame, features: dict[str, Column]
) -> dict[str, float]:
    feature_vector = array_to_vector(array(*features.values())).alias("features")
    training_df = examples.select(
        feature_vector, log1p("actual_citations").alias("label")
    )
    model = LinearRegression(solver="normal", regParam=_L2_PENALTY).fit(training_df)
    weights = {
        "constant": model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }
    return {name: round(weight, _DECIMALS) for name, weight in weights.items()}
