"""Small helpers for building projections."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(key: Column, mapping: Mapping) -> Column:
    """Return the value for ``key`` in a small constant mapping, or null if the key is missing."""
    cases = [F.when(key == map_key, value) for map_key, value in mapping.items()]
    return F.coalesce(*cases, F.lit(None))


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row.

    Catalyst's predicate pushdown inlines a projected expression at every reference in a filter,
    which would parse the same payload many times. Filters on generator output are not pushed
    down, so the columns are produced by a single-row generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
