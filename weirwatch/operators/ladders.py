"""Encode the rules that a value meets as a single rank, and aggregate over ranges of ranks.

The distinct thresholds of each sensor and condition form a sorted index, ranked from the easiest to meet. A
value meets the ranks from 1 up to its own, or only its own for equality. Evaluating a series of values against
thousands of rules thus reduces to a series of rank ranges, without joining values to individual rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.operators.joins import skewed_lookup_join
from weirwatch.operators.ordered import Slices, max_of, sum_of
from weirwatch.operators.rules import (
    PREDICATE_COLUMNS,
    get_distinct_predicates,
    get_usable_rules,
)
from weirwatch.session import materialize
from weirwatch.vocabulary import BELOW, EQUAL

INDEX_KEYS = ["sensor_id", "condition"]
RANK_KEYS = [*INDEX_KEYS, "rank"]
BLOCK_KEYS = ["block_level", "block"]


class ThresholdIndex:
    """Index of the distinct predicates in a set of rules.

    ``tests`` holds the ranked predicates. Its ``weight`` column counts the rules that a value of that rank meets.
    """

    def __init__(self, rules: DataFrame):
        self._rules = get_usable_rules(rules)
        sort_columns = {"height": _signed_value("threshold"), "turn": F.lit(1)}
        self._axis = Slices.plan(
            self._rules.withColumns(sort_columns), INDEX_KEYS, list(sort_columns)
        )
        preceding_aggs = {
            "rank": sum_of(F.lit(1)),
            "weight": sum_of(F.when(~_is_equality(), F.col("rules"))),
        }
        rank_columns = {
            "rank": F.coalesce("rank", F.lit(0)) + 1,
            "weight": F.coalesce("weight", F.lit(0)) + F.col("rules"),
        }
        running_totals = self._axis.with_totals(
            get_distinct_predicates(rules).withColumns(sort_columns), **preceding_aggs
        )
        self.tests = materialize(running_totals.withColumns(rank_columns))

    def ranked_rules(self) -> DataFrame:
        """Return the ``rule_id`` and ``RANK_KEYS`` of each usable rule."""
        predicate = F.struct(*PREDICATE_COLUMNS).alias("test")
        rules = self._rules.select("rule_id", predicate)
        ranks = self.tests.select(predicate, *RANK_KEYS)
        return skewed_lookup_join(rules, ranks, "test", salt="rule_id").drop("test")

    def place(self, points: DataFrame) -> DataFrame:
        """Return each point once per ``condition`` in which its ``value`` meets a rule, with ``rank`` and ``weight``.

        The number of points per sensor must be bounded (e.g. one per tick), as slices are planned from thresholds only.
        """
        lower_bounds = self.tests.filter(F.col("rank") == 1).select(
            *INDEX_KEYS, F.col("height").alias("foot")
        )
        # A value sorts before an equal threshold, except for equality rules.
        sort_columns = {
            "height": _signed_value("value"),
            "turn": F.when(_is_equality(), 2).otherwise(0),
        }
        candidates = (
            points.join(lower_bounds, "sensor_id")
            .withColumns(sort_columns)
            .filter(F.col("height") >= F.col("foot"))
        )
        thresholds = self.tests.select(
            *INDEX_KEYS,
            *sort_columns,
            F.struct("rank", "height", "weight").alias("rung")
        )
        return (
            self._axis.with_totals(
                union_by_name([candidates, thresholds]), reached=max_of(F.col("rung"))
            )
            .filter(F.col("rung").isNull() & F.col("reached").isNotNull())
            .filter(~_is_equality() | (F.col("reached.height") == F.col("height")))
            .select(*points.columns, "condition", "reached.rank", "reached.weight")
        )


def first_newly_met_rank(other_rank: Column) -> Column:
    """Return the start of the rank range that a point meets but a point of ``other_rank`` does not.

    The range ends at ``rank``. An ``other_rank`` of 0 means no predicate is met.
    """
    return F.when(
        _is_equality() & (other_rank != F.col("rank")), F.col("rank")
    ).otherwise(other_rank + 1)


def with_covering_blocks(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Decompose a range of positive integers into a few aligned power-of-two blocks (dyadic intervals).

    Returns one row per block, identified by ``BLOCK_KEYS``.
    """
    low = _block_index(first - 1) + 1
    high = _block_index(last + 1)
    boundary_blocks = F.array(
        F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1)
    )
    levels = _explode_block_levels(df.filter(first <= last), last - first + 1)
    return (
        levels.filter(low < high)
        .withColumn("block", F.explode(boundary_blocks))
        .filter(F.col("block").isNotNull())
    )


def with_enclosing_blocks(df: DataFrame, position: Column) -> DataFrame:
    """Return one row per block (``BLOCK_KEYS``) containing the positive integer ``position``.

    Any range containing ``position`` has exactly one of these among its covering blocks.
    """
    return _explode_block_levels(df, position).withColumn(
        "block", _block_index(position)
    )


def _explode_block_levels(df: DataFrame, size: Column) -> DataFrame:
    return df.withColumn(
        "block_level", F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 1))
    )


def _block_index(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("block_level"))


def _is_equality() -> Column:
    return F.col("condition") == EQUAL


def _signed_value(column_name: str) -> Column:
    return F.when(F.col("condition") == BELOW, -F.col(column_name)).otherwise(
        F.col(column_name)
    )
