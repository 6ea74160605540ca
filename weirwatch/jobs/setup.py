"""Initialize a store with its core tables and seed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions.times import current_local_time
from weirwatch.operators.registry import audit_timestamps
from weirwatch.sources.store import Replace, Store
from weirwatch.tables import CORE_TABLES, ENVIRONMENTS, SENSOR_TYPES, Table
from weirwatch.vocabulary import ENVIRONMENT_COUNT, ENVIRONMENT_PREFIX, KNOWN_TYPES


def set_up_store(spark: SparkSession, location: str) -> Store:
    """Create missing tables and seed empty reference tables, stopping at the first failed step."""
    store = Store(spark, location)
    create_tables(store)
    seed_sensor_types(store)
    seed_environments(store)
    return store


def create_tables(store: Store) -> None:
    """Create any missing core tables as empty tables."""
    missing_tables = [table for table in CORE_TABLES if not store.has(table)]
    store.commit(*(Replace(table, store.read(table)) for table in missing_tables))


def seed_sensor_types(store: Store) -> None:
    """Insert the known sensor types if the table is empty."""
    rows = (
        F.struct(
            *(F.lit(value).alias(name) for name, value in sensor_type._asdict().items())
        )
        for sensor_type in KNOWN_TYPES
    )
    _seed_if_empty(store, SENSOR_TYPES, store.spark.tvf.inline(F.array(*rows)))


def seed_environments(store: Store, count: int = ENVIRONMENT_COUNT) -> None:
    """Insert ``count`` numbered reservoirs if the environments table is empty."""
    name = F.concat(F.lit(ENVIRONMENT_PREFIX), F.col("id").cast("string"))
    _seed_if_empty(
        store,
        ENVIRONMENTS,
        store.spark.range(1, count + 1, numPartitions=1).withColumn("name", name),
    )


def _seed_if_empty(store: Store, table: Table, seed_df: DataFrame) -> None:
    if store.read(table).isEmpty():
        store.commit(
            Replace(table, seed_df.select("*", *audit_timestamps(current_local_time())))
        )
