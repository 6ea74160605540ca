"""Exact, parallel window calculations on data with skewed keys.

A window partitioned by sensor sends all rows of a hot sensor to one task, and an unpartitioned window
does that to the whole table. :class:`Slices` splits such groups into contiguous ranges of their sort
order. Each slice is its own window partition, and the state it needs from other slices (their partial
aggregates or boundary rows) is supplied separately.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from weirwatch.functions.columns import with_expensive_columns
from weirwatch.operators.skew import (
    SplitPoint,
    find_split_points,
    in_split_group,
    group_sort_key,
)

SLICE_COLUMN = "_slice"
ROWS_PER_TASK = 500_000

# Window frame bounds for an aggregate, relative to the current row.
PRECEDING_ROWS = (Window.unboundedPreceding, -1)
FOLLOWING_ROWS = (1, Window.unboundedFollowing)
WHOLE_GROUP = (Window.unboundedPreceding, Window.unboundedFollowing)


class MergeableAggregate(NamedTuple):
    """A window aggregate and the function that merges its partial results from two disjoint sets of rows."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    column: Column
    span: tuple[int, int]


def sum_of(
    column: Column, span: tuple[int, int] = PRECEDING_ROWS
) -> MergeableAggregate:
    """Build a mergeable sum of ``column`` over ``span``; null if the frame has no non-null values."""
    return MergeableAggregate(
        F.sum, lambda left, right: F.coalesce(left + right, left, right), column, span
    )


def max_of(
    column: Column, span: tuple[int, int] = PRECEDING_ROWS
) -> MergeableAggregate:
    """Build a mergeable maximum of ``column`` over ``span``."""
    return MergeableAggregate(F.max, F.greatest, column, span)


def min_of(
    column: Column, span: tuple[int, int] = PRECEDING_ROWS
) -> MergeableAggregate:
    """Build a mergeable minimum of ``column`` over ``span``."""
    return MergeableAggregate(F.min, F.least, column, span)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, sorting nulls first. Uses partial aggregation before the shuffle."""
    return _pick_per_group(df, keys, order_by, F.min)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, sorting nulls first. Uses partial aggregation before the shuffle."""
    return _pick_per_group(df, keys, order_by, F.max)


def _pick_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(agg_func(F.struct(*order_by, *other_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


@dataclass(frozen=True, eq=False)
class Slices:
    """A plan that groups rows by ``keys``, sorts them by ascending ``order`` and range-partitions large groups.

    The split points come from a sample, but they only affect load balancing, never the result. They
    are literals in the query plan, so task retries are deterministic, and they can be computed from a
    cheap scan and then applied to DataFrames derived from it.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[SplitPoint]
    row_count: int = 0

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Slices":
        """Sample ``df`` to find the skewed groups and their split points."""
        row_count = df.count()
        return cls(
            keys, order_by, find_split_points(df, keys, order_by, row_count), row_count
        )

    def by_group(
        self, df: DataFrame, compute: Callable[[DataFrame, "Slices"], DataFrame]
    ) -> DataFrame:
        """Apply ``compute(df, slices)``, which must process each group independently.

        Unsplit groups are shuffled once, into partitions of about ``ROWS_PER_TASK`` rows, where all of their
        aggregates and windows run. Partial aggregation would hold a whole input split in memory for little
        reduction. Split groups are processed separately, so they are still partially aggregated and sliced.
        """
        num_partitions = max(
            df.sparkSession.sparkContext.defaultParallelism,
            self.row_count // ROWS_PER_TASK + 1,
        )
        unsplit = df.filter(~self._is_cut()) if self.cuts else df
        result = compute(
            unsplit.repartition(num_partitions, *self.keys), replace(self, cuts=())
        )
        return (
            result.unionByName(compute(df.filter(self._is_cut()), self))
            if self.cuts
            else result
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: 0 in unsplit groups, and increasing with the sort order in split groups."""
        if self.keys and not self.cuts:
            return df.withColumn(SLICE_COLUMN, F.lit(0))
        sort_key = F.when(self._is_cut(), group_sort_key(self.keys, self.order))
        search_df = df.withColumns({"_at": sort_key, "_node": F.lit(0)})
        level_type = ArrayType(search_df.schema["_at"].dataType)
        # Binary search with one projection per tree level. The empty bound sorts before all rows.
        bounds = ["{}", *(split_point.position for split_point in self.cuts)]
        for depth in reversed(range(len(bounds).bit_length())):
            level = F.from_json(
                F.lit(f"[{','.join(bounds[2**depth - 1 :: 2 * 2**depth])}]"), level_type
            )
            branch = F.when(F.get(level, F.col("_node")) <= F.col("_at"), 1).otherwise(
                0
            )
            search_df = search_df.withColumn("_node", 2 * F.col("_node") + branch)
        # Prevent Catalyst from inlining the projections, which would double the expression size at each level.
        return with_expensive_columns(search_df, **{SLICE_COLUMN: F.col("_node")}).drop(
            "_at", "_node"
        )

    def with_totals(self, df: DataFrame, **aggregates: MergeableAggregate) -> DataFrame:
        """Add one column per aggregate, computed over the preceding, following or all rows of the group."""
        return self._with_totals(self.assign(df), aggregates).drop(SLICE_COLUMN)

    def with_row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        counted = self.with_totals(df, **{name: sum_of(F.lit(1))})
        return counted.withColumn(name, F.coalesce(name, F.lit(0)) + 1)

    def with_lookback(
        self,
        df: DataFrame,
        max_lag: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add the columns from ``build_columns(window)``, which may look back at most ``max_lag`` rows per group."""
        return self._with_lookback(
            self.assign(df), max_lag, build_columns, backwards=False
        ).drop(SLICE_COLUMN)

    def with_previous(self, df: DataFrame, *names: str) -> DataFrame:
        """Add ``previous_<name>`` for each name: the previous row's value, or null in a group's first row."""
        return self.with_lookback(
            df,
            1,
            lambda window: {
                f"previous_{name}": F.lag(name).over(window) for name in names
            },
        )

    def with_runs(
        self, df: DataFrame, *names: str, backwards: bool = False
    ) -> DataFrame:
        """Add ``run``, a 1-based index of the runs of consecutive rows with equal ``names`` columns (null-safe).

        ``follows`` holds the sort columns of the previous row in the same run, and is null in the run's
        first row. With ``backwards``, both are computed in descending order.
        """
        run_key = F.struct(*names)

        def build_predecessor_column(window: WindowSpec) -> dict[str, Column]:
            return {
                "follows": F.when(
                    run_key == F.lag(run_key).over(window),
                    F.lag(F.struct(*self.order)).over(window),
                )
            }

        lagged = self._with_lookback(
            self.assign(df), 1, build_predecessor_column, backwards
        )
        is_run_start = F.col("follows").isNull().cast("long")
        counted = self._with_totals(
            lagged,
            {
                "run": sum_of(
                    is_run_start, FOLLOWING_ROWS if backwards else PRECEDING_ROWS
                )
            },
        )
        return counted.withColumn(
            "run", F.coalesce("run", F.lit(0)) + is_run_start
        ).drop(SLICE_COLUMN)

    def _is_cut(self) -> Column:
        return in_split_group(self.keys, self.cuts) if self.keys else F.lit(True)

    def _with_totals(
        self, sliced: DataFrame, aggregates: dict[str, MergeableAggregate]
    ) -> DataFrame:
        partition_cols = [*self.keys, SLICE_COLUMN]
        local_totals = sliced.withColumns(
            {
                name: agg.aggregate(agg.column).over(
                    _build_window_frame(partition_cols, self.order, agg.span)
                )
                for name, agg in aggregates.items()
            }
        )
        if not self.cuts:
            return local_totals

        def aggregate_other_slices(name: str, agg: MergeableAggregate) -> Column:
            def over(span: tuple[int, int]) -> Column:
                return agg.aggregate(name).over(
                    _build_window_frame(self.keys, [SLICE_COLUMN], span)
                )

            return (
                agg.combine(over(PRECEDING_ROWS), over(FOLLOWING_ROWS))
                if agg.span == WHOLE_GROUP
                else over(agg.span)
            )

        # Safe to broadcast: one row per slice of a split group, so at most twice the split point limit.
        other_slice_totals = (
            sliced.filter(self._is_cut())
            .groupBy(*partition_cols)
            .agg(
                *(
                    agg.aggregate(agg.column).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(
                F.struct(*partition_cols).alias("_part"),
                F.struct(
                    *(
                        aggregate_other_slices(*item).alias(item[0])
                        for item in aggregates.items()
                    )
                ).alias("_rest"),
            )
        )
        return (
            local_totals.join(
                F.broadcast(other_slice_totals),
                F.struct(*partition_cols) == F.col("_part"),
                "left",
            )
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col("_rest")[name])
                    for name, agg in aggregates.items()
                }
            )
            .drop("_part", "_rest")
        )

    def _with_lookback(
        self,
        sliced: DataFrame,
        max_lag: int,
        build_columns: Callable[[WindowSpec], dict],
        backwards: bool,
    ) -> DataFrame:
        partition_cols = [*self.keys, SLICE_COLUMN]
        window_cols = build_columns(
            _build_window(partition_cols, self.order, backwards)
        )
        if not self.cuts:
            return sliced.withColumns(window_cols)

        # Replicate each slice's trailing rows to every later slice that starts within max_lag rows of them.
        lookahead_window = _build_window(self.keys, self.order, backwards).rowsBetween(
            1, max_lag
        )
        overlap_rows = (
            sliced.filter(self._is_cut())
            .withColumn(
                "_from_end",
                F.row_number().over(
                    _build_window(partition_cols, self.order, not backwards)
                ),
            )
            .filter(F.col("_from_end") <= max_lag)
            .withColumn(
                "_borrowers",
                F.array_remove(
                    F.collect_set(SLICE_COLUMN).over(lookahead_window),
                    F.col(SLICE_COLUMN),
                ),
            )
            .withColumn(SLICE_COLUMN, F.explode("_borrowers"))
            .select(*sliced.columns, F.lit(True).alias("_lent"))
        )
        padded = sliced.withColumn("_lent", F.lit(False)).unionByName(overlap_rows)
        return padded.withColumns(window_cols).filter(~F.col("_lent")).drop("_lent")


def _build_window(
    partition_cols: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    return Window.partitionBy(*partition_cols).orderBy(
        *(direction(name) for name in order_by)
    )


def _build_window_frame(
    partition_cols: Sequence[str], order_by: Sequence[str], span: tuple[int, int]
) -> WindowSpec:
    """Build a window over ``span``, reversing the sort for following frames, which Spark recomputes for every row."""
    if span == FOLLOWING_ROWS:
        return _build_window(partition_cols, order_by, backwards=True).rowsBetween(
            *PRECEDING_ROWS
        )
    return _build_window(partition_cols, order_by, backwards=False).rowsBetween(*span)
