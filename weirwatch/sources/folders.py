"""Read and write tables as plain Parquet in ``[<partition>=<value>/]batch=<number>`` folders."""

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirwatch.functions.columns import union_by_name
from weirwatch.session import default_setting
from weirwatch.sources.files import Files
from weirwatch.sources.pointer import Copy
from weirwatch.tables import Table

BATCH = "batch"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Upper bound on the size of an empty Parquet file.
_EMPTY_FILE_BYTES = 8192
# With one writer, a task first sorts its rows by partition. With concurrent writers, it only sorts at this limit.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16
# Parquet falls back to plain encoding when a column's dictionary reaches 1 MiB (about 26,000 UUIDs) or its first
# page has few duplicates. A larger fleet's ids would then be stored in full in every row. Row ids are unique, so
# they need no dictionary.
_LARGE_DICTIONARY_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 16 * 1024 * 1024,
    "parquet.page.size": 16 * 1024 * 1024,
    "parquet.page.row.count.limit": 400_000,
    "parquet.enable.dictionary#id": False,
}


def read_paths(spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
    """Read ``paths`` recursively. With no paths, return an empty DataFrame that Catalyst prunes from unions and joins."""
    if paths:
        return spark.read.schema(table.schema).parquet(*paths, recursiveFileLookup=True)
    null_row = F.lit(None).cast(f"STRUCT<{table.schema}>").alias("row")
    return spark.range(0).select(null_row).select("row.*").limit(0)


def scan(
    spark: SparkSession, table: Table, copy: Copy, partitions: Collection[str] | None
) -> DataFrame:
    """Read the current rows with their partition and ``BATCH`` columns, listing files only in ``partitions`` if given."""
    last_batch = max(copy.appended, copy.replaced)
    layers = []

    def get_partition_path(name: str) -> str:
        last_stale_batch, batch = copy.rewritten.get(name, (-1, None))
        folder = f"{copy.folder}/{table.partition.column}={name}"
        return (
            folder if copy.appended > last_stale_batch else f"{folder}/{BATCH}={batch}"
        )

    paths = [copy.folder] if partitions is None else map(get_partition_path, partitions)
    if last_batch and (paths := list(filter(Files(spark, copy.folder).exists, paths))):
        df = (
            spark.read.schema(_folder_schema(table))
            .option("basePath", copy.folder)
            .parquet(*paths)
        )
        layers.append(
            df.filter(
                F.col(BATCH).between(_last_unused_batch(table, copy) + 1, last_batch)
            )
        )
    if copy.seed:
        df = scan(spark, table, copy.seed, partitions)
        layers.append(
            df.filter(~_in_partitions(table, copy.rewritten)) if copy.rewritten else df
        )
    if not layers:
        df = read_paths(spark, table, [copy.folder] if copy.plain else [])
        layers.append(_with_partition_column(df, table).withColumn(BATCH, F.lit(0)))
    return (
        union_by_name(layers)
        if partitions is None
        else union_by_name(layers).filter(_in_partitions(table, partitions))
    )


def write(df: DataFrame, table: Table, folder: str, rebalance: bool) -> list[str]:
    """Write to a new folder and return its non-empty subpaths: ``/<partition>=<value>``, or ``""`` if unpartitioned."""
    spark = df.sparkSession
    partition_columns = [table.partition.column] if table.partition else []
    columns = (
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(table.schema)
    )
    df = _with_partition_column(df.select(*columns), table)
    writer = (df.hint("rebalance", *partition_columns) if rebalance else df).write
    files = Files(spark, folder)
    if partition_columns:
        with default_setting(spark, _OPEN_FILES_SETTING, str(_OPEN_FILES)):
            writer.partitionBy(*partition_columns).parquet(folder)
        return [f"/{name}" for name in files.names(f"{folder}/*=*")]
    writer.options(**_LARGE_DICTIONARY_OPTIONS).parquet(folder)
    is_empty = (
        files.size(folder) < _EMPTY_FILE_BYTES
        and read_paths(spark, table, [folder]).isEmpty()
    )
    return [] if is_empty else [""]


def get_partition_names(df: DataFrame, table: Table) -> list[str]:
    """Return the sorted names of the ``table`` partitions that the rows of ``df`` belong to."""
    partition_values = (
        _with_partition_column(df, table).select(table.partition.column).distinct()
    )
    return sorted(
        row[0] for row in partition_values.select(_partition_name(table)).collect()
    )


def _with_partition_column(df: DataFrame, table: Table) -> DataFrame:
    if table.partition is None or table.partition.column in df.columns:
        return df
    return df.withColumn(table.partition.column, F.expr(table.partition.expression))


def _partition_name(table: Table) -> Column:
    return F.coalesce(
        F.col(table.partition.column).cast("string"), F.lit(_NULL_PARTITION)
    )


def _in_partitions(table: Table, names: Collection[str]) -> Column:
    column = table.partition.column
    data_type = table.partition.type
    values = ", ".join(
        f"CAST('{name}' AS {data_type})" for name in names if name != _NULL_PARTITION
    )
    is_listed = F.expr(f"{column} IN ({values})") if values else F.lit(False)
    return F.when(F.col(column).isNull(), _NULL_PARTITION in names).otherwise(is_listed)


def _last_unused_batch(table: Table, copy: Copy) -> Column:
    if not copy.rewritten:
        return F.lit(0)
    stale_batches_json = json.dumps(
        {
            name: last_stale_batch
            for name, (last_stale_batch, _) in copy.rewritten.items()
        }
    )
    return F.coalesce(
        F.from_json(F.lit(stale_batches_json), "MAP<STRING, BIGINT>")[
            _partition_name(table)
        ],
        F.lit(0),
    )


def _folder_schema(table: Table) -> StructType:
    partition_fields = (
        [f"{table.partition.column} {table.partition.type}"] if table.partition else []
    )
    schema = StructType.fromDDL(
        ", ".join([table.schema, *partition_fields, f"{BATCH} BIGINT"])
    )
    return StructType(list({field.name: field for field in schema}.values()))
