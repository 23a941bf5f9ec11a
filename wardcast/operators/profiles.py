"""Moments, exact medians and approximate quantiles of numeric columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.operators.ordered import group_sum, running_sum, with_window_measures

# In a sample of this size, these quantiles lie more than five standard errors from the median.
_SAMPLE_VALUES = 20_000
_MEDIAN_BRACKET = [0.48, 0.52]
_BRACKET_ACCURACY = 1_000

# The sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000


@dataclass(frozen=True)
class ColumnProfile:
    """Summary statistics of a column's non-null values. They are None when ``present`` is 0."""

    present: int
    missing: int
    smallest: float | None
    largest: float | None
    mean: float | None
    variance: float | None
    median: float | None


def profile_columns(
    df: DataFrame, sample_size: int = _SAMPLE_VALUES
) -> dict[str, ColumnProfile]:
    """Profile each column of ``df``. Non-null values must be finite doubles.

    Spark's exact ``median`` collects all distinct values of a column in one task. Instead, this
    estimates bounds on the median from a sample, ranks the values within them and only counts the
    rest. If the median falls outside the bounds, the full column is ranked, so the result is
    always exact.
    """
    stats_by_column = df.agg(*map(_summary_stats_expr, df.columns)).first().asDict()
    max_count = max(stats.present for stats in stats_by_column.values())
    if max_count <= sample_size:
        medians = _compute_medians(df, max_count)
    else:
        medians = _compute_medians(
            _mask_outside_median_bracket(df, sample_size / max_count), max_count
        )
        if fallback_cols := [
            name for name, median in medians.items() if not math.isfinite(median)
        ]:
            medians |= _compute_medians(df.select(*fallback_cols), max_count)
    return {
        name: ColumnProfile(**stats.asDict(), median=medians.get(name))
        for name, stats in stats_by_column.items()
    }


def compute_approx_quantiles(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return one quantile per ``column`` and ``percent``, with a rank error of at most 0.025%."""
    # Append an all-null row so every column appears in the result even if the input is empty.
    padded_df = df.unionByName(
        df.sparkSession.range(1).select(), allowMissingColumns=True
    )
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    return (
        padded_df.unpivot([], df.columns, "column", "value")
        .groupBy("column")
        .agg(F.count("value").alias("value_count"), quantiles.alias("values"))
        .select("*", F.posexplode(F.lit(list(percents))).alias("place", "percent"))
        .withColumn("quantile_value", F.get("values", "place"))
        .select("column", "percent", "value_count", "quantile_value")
    )


def _summary_stats_expr(name: str) -> Column:
    return F.expr(f"""struct(
            count(`{name}`) as present, count(*) - count(`{name}`) as missing,
            min(`{name}`) as smallest, max(`{name}`) as largest,
            avg(`{name}`) as mean, var_pop(`{name}`) as variance
        ) as `{name}`""")


def _mask_outside_median_bracket(df: DataFrame, fraction: float) -> DataFrame:
    """Replace values below or above each column's sampled median bracket with -inf or +inf."""
    brackets_df = df.sample(fraction=fraction, seed=0).agg(
        *[
            F.percentile_approx(name, _MEDIAN_BRACKET, _BRACKET_ACCURACY)
            for name in df.columns
        ]
    )
    masked_cols = {}
    for name, bracket in zip(df.columns, brackets_df.first()):
        value, (low, high) = F.col(name), bracket or (-math.inf, math.inf)
        masked_cols[name] = (
            F.when(value < low, -math.inf).when(value > high, math.inf).otherwise(value)
        )
    return df.withColumns(masked_cols)


def _compute_medians(df: DataFrame, max_count: int) -> dict[str, float]:
    values_df = df.unpivot([], df.columns, "column", "value").dropna()
    ranked_df = with_window_measures(
        values_df.groupBy("column", "value").count(),
        ["column"],
        ["value"],
        largest_group=max_count,
        through=running_sum("count"),
        total=group_sum("count"),
    )
    count_below = F.col("through") - F.col("count")
    cumulative_count = F.col("through")
    middle_df = ranked_df.filter(
        F.col("total").between(2 * count_below, 2 * cumulative_count)
    )
    return dict(middle_df.groupBy("column").agg(F.avg("value")).collect())
