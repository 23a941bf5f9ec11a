"""Window functions that stay parallel on skewed partition keys.

A standard window sorts each group in a single task. That causes stragglers on the placeholder
record for unidentified patients, and on groups such as "all scores of one model".
:class:`SlicedWindow` range-partitions only the oversized groups into slices, using sampled
boundaries. Each slice is windowed independently, and one summary row per slice propagates counts,
sums and lead/lag values across boundaries. Sampling affects the boundaries, never the result::

    window = SlicedWindow.fit(stays, keys=["patient_id"], order=["start_time", "encounter_id"])
    window.scan(stays, visits=count_before(), next_start=next_value("start_time"))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardcast.functions.numbers import flag
from wardcast.operators.samples import get_cached_sample_result
from wardcast.sources.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.wardcast.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

# Caps the size of the sample, boundary list and broadcast summaries, regardless of input size.
MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 16

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the logic to merge its partial results across a group's slices.

    Attributes:
        within: Evaluates the function over the window of a single slice.
        summary: Aggregates a slice to one value, given the sort key.
        across: Computes the cross-slice contribution from the summaries and a window over them.
        combine: Merges ``within`` and ``across``. The latter is null for unsliced groups.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def count_before(among: Column | None = None) -> WindowMeasure:
    """Count the preceding rows in the group, optionally only those matching ``among``."""
    return sum_before(_null_unless(among, F.lit(1)))


def sum_before(value: Column | str) -> WindowMeasure:
    """Sum ``value`` over the preceding rows in the group; 0 if all are null."""
    return _build_aggregate_measure(
        F.sum, value, _PRECEDING_FRAME, _PRECEDING_FRAME, _add
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Compute the group's cumulative sum, including the current row; 0 if all values are null."""
    return _build_aggregate_measure(
        F.sum, value, _CUMULATIVE_FRAME, _PRECEDING_FRAME, _add
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Sum ``value`` over the entire group."""
    return _build_aggregate_measure(
        F.sum,
        value,
        _UNBOUNDED_FRAME,
        _UNBOUNDED_FRAME,
        lambda own, group_total: F.coalesce(group_total, own),
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Return the maximum of ``value`` over the preceding rows in the group."""
    return _build_aggregate_measure(
        F.max, value, _PRECEDING_FRAME, _PRECEDING_FRAME, F.greatest
    )


def next_value(col_name: str, among: Column | None = None) -> WindowMeasure:
    """Return the value from the group's next row (matching ``among``, if given), or null."""
    return _build_offset_measure(col_name, among, "lead", F.min_by)


def previous_value(col_name: str, among: Column | None = None) -> WindowMeasure:
    """Return the value from the group's previous row. See :func:`next_value`."""
    return _build_offset_measure(col_name, among, "lag", F.max_by)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    largest_group: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, evaluating the potentially expensive ``df`` only once.

    ``largest_group`` is an optional upper bound on the rows per group. If it is small enough, a
    standard window is used.
    """
    if largest_group is not None and largest_group < 2 * get_min_slice_rows(
        df.sparkSession
    ):
        return SlicedWindow(tuple(keys), tuple(order)).scan(df, **measures)
    materialized_df = materialize(df, "groups")
    return SlicedWindow.fit(materialized_df, keys, order).scan(
        materialized_df, **measures
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    Null is treated as a regular key value.

    Attributes:
        cuts: Slice lower bounds in ascending order, each a JSON object of key and order values.
        cut_groups: Key hashes of the sliced groups, so other rows can skip the boundary search.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...] = ()
    cut_groups: frozenset[int] = frozenset()

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SlicedWindow:
        """Detect the oversized groups in ``df`` and choose their slice boundaries.

        This counts the rows and samples the key and order columns, so ``df`` should be read
        directly from a table. Rows that tie on ``order`` always share a slice.
        """
        spark = df.sparkSession
        num_slices = (
            int(spark.conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION
        )
        params = (
            tuple(keys),
            tuple(order),
            min(num_slices, MAX_SLICES),
            get_min_slice_rows(spark),
        )
        return get_cached_sample_result(
            df.select(*keys, *order), params, lambda: cls._cut(df, *params)
        )

    @classmethod
    def _cut(
        cls,
        df: DataFrame,
        keys: tuple[str, ...],
        order: tuple[str, ...],
        num_slices: int,
        min_rows: int,
    ) -> SlicedWindow:
        row_count = df.count()
        rows_per_slice = max(min_rows, row_count // num_slices + 1)
        if row_count < 2 * rows_per_slice:
            return cls(keys, order)

        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        # The limit is twice the expected maximum. Dropping boundaries only makes slices larger.
        boundaries = (
            df.select(*keys, *order)
            .sample(fraction=stride / rows_per_slice, seed=0)
            .withColumn(
                "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
            )
            .filter(F.col("_rank") % stride == 0)
            .orderBy(*keys, *order)
            .select(F.to_json(F.struct(*keys, *order)), F.xxhash64(*keys))
            .take(2 * MAX_SLICES)
        )
        return cls(
            keys,
            order,
            cuts=tuple(boundary for boundary, _ in boundaries),
            cut_groups=frozenset(key_hash for _, key_hash in boundaries),
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add a slice ID column so that consecutive scans share one shuffle and sort."""
        if not self.cuts or _SLICE in df.columns:
            return df
        sort_key_df = df.select(*self.keys, *self.order)
        search_df = df.withColumns(
            {
                "_place": F.when(self._in_cut_group(), F.struct(*sort_key_df.columns)),
                _SLICE: F.lit(0),
            }
        )
        # Unroll the binary search into one projection per step to stay in codegen. Each step
        # resolves one bit of the slice ID and embeds only the boundaries it can probe.
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidates = ",".join(self.cuts[(1 << bit) - 1 :: 2 << bit])
            boundary = F.get(
                F.from_json(F.lit(f"[{candidates}]"), ArrayType(sort_key_df.schema)),
                _SLICE,
            )
            search_df = search_df.withColumn(
                _SLICE, 2 * F.col(_SLICE) + flag(F.col("_place") >= boundary)
            )
        return search_df.drop("_place")

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. ``df`` may differ from the DataFrame passed to ``fit``."""
        if not self.cuts:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {
                    name: m.combine(m.within(window), F.lit(None))
                    for name, m in measures.items()
                }
            )

        sliced_df = self.sliced(df)
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        within_df = sliced_df.withColumns(
            {name: m.within(window) for name, m in measures.items()}
        )
        across_df = F.broadcast(self._across_slices(sliced_df, measures))
        return within_df.join(
            across_df, F.struct(*self.keys, _SLICE) == F.col("_of"), "left"
        ).select(
            *df.columns,
            *[
                m.combine(F.col(name), F.col(f"_across_{name}")).alias(name)
                for name, m in measures.items()
            ],
        )

    def _across_slices(
        self, sliced_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Return cross-slice values for each slice of a sliced group, at most two rows per boundary."""
        sort_key = F.struct(*self.order)
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        across_cols = [
            m.across(F.col(n), window).alias(f"_across_{n}")
            for n, m in measures.items()
        ]
        return (
            sliced_df.filter(self._in_cut_group())
            .groupBy(*self.keys, _SLICE)
            .agg(*[m.summary(sort_key).alias(name) for name, m in measures.items()])
            .select(F.struct(*self.keys, _SLICE).alias("_of"), *across_cols)
        )

    def _in_cut_group(self) -> Column:
        return F.xxhash64(*self.keys).isin(sorted(self.cut_groups))


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum rows per slice. Groups under twice this size are not worth splitting."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def _build_aggregate_measure(
    agg_fn: Callable[[Column | str], Column],
    value: Column | str,
    rows_frame: tuple[int, int],
    slices_frame: tuple[int, int],
    combine: Callable[[Column, Column], Column],
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: agg_fn(value).over(window.rowsBetween(*rows_frame)),
        summary=lambda sort_key: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*slices_frame)
        ),
        combine=combine,
    )


def _build_offset_measure(
    col_name: str,
    among: Column | None,
    fn_name: str,
    summary_fn: Callable[[Column, Column], Column],
) -> WindowMeasure:
    def apply_offset(value: Column, window: WindowSpec) -> Column:
        # Call the SQL function directly because ``F.lead`` and ``F.lag`` don't expose IGNORE NULLS.
        ignore_nulls = F.lit(among is not None)
        return F.call_function(
            fn_name, value, F.lit(1), F.lit(None), ignore_nulls
        ).over(window)

    # Wrap in a struct to distinguish "no such row in this slice" from "a row with a null value".
    wrapped_value = _null_unless(among, F.struct(F.col(col_name).alias("value")))
    return WindowMeasure(
        within=lambda window: apply_offset(wrapped_value, window),
        summary=lambda sort_key: summary_fn(
            wrapped_value, _null_unless(among, sort_key)
        ),
        across=apply_offset,
        combine=lambda own, other: F.coalesce(own, other)["value"],
    )


def _null_unless(among: Column | None, value: Column) -> Column:
    return value if among is None else F.when(among, value)


def _add(own: Column, earlier: Column) -> Column:
    return F.coalesce(own, F.lit(0)) + F.coalesce(earlier, F.lit(0))
