"""Jobs that scan all readings keep shuffle volume low, and no task buffers an entire input split in memory."""

import uuid
from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.support import at, frame, collect_sorted_rows
from weirwatch.models.thresholds import suggest_thresholds
from weirwatch.operators import ordered
from weirwatch.operators.cleanup import deduplicate_readings, plan_expiry
from weirwatch.operators.readings import get_latest_readings
from weirwatch.operators.series import resample
from weirwatch.session import default_setting
from weirwatch.sources import folders
from weirwatch.tables import SENSOR_DATA, Table

READINGS, FLEET = 120_000, 300


class StageMetrics(NamedTuple):
    scanned: int
    shuffled: int
    memory: int


def collect_stage_metrics(spark, action: Callable[[], object]) -> list[StageMetrics]:
    """Run ``action`` and return each stage's input records, shuffle write records and peak execution memory in bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stages = []
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Long-running sessions evict skipped stages first, even recent ones. Every task that ran must still be counted.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    completed_tasks = sum(
        status_store.job(job_id).numCompletedTasks() for job_id in job_ids
    )
    assert sum(stage.numCompleteTasks() for stage in stages) == completed_tasks
    return [
        StageMetrics(
            stage.inputRecords(),
            stage.shuffleWriteRecords(),
            stage.peakExecutionMemory(),
        )
        for stage in stages
    ]


def run(df) -> None:
    df.write.format("noop").mode("append").save()


def make_round_robin_readings(spark, num_readings: int, num_sensors: int):
    """Generate readings in which each sensor reports a new value every 30 minutes."""
    timestamp = F.expr(
        f"timestampadd(MINUTE, id DIV {num_sensors} * 30, TIMESTAMP_NTZ '2024-03-01 00:00:00')"
    )
    return spark.range(num_readings, numPartitions=1).select(
        "id",
        F.md5((F.col("id") % num_sensors).cast("string")).alias("sensor_id"),
        F.col("id").cast("string").alias("data"),
        timestamp.alias("gathered_at"),
        timestamp.alias("created_at"),
    )


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("fleet") / "readings")
    make_round_robin_readings(spark, READINGS, FLEET).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def test_deduplication_shuffles_each_reading_once(spark, readings):
    stages = collect_stage_metrics(spark, lambda: run(deduplicate_readings(readings)))
    assert READINGS <= sum(stage.shuffled for stage in stages) < 1.1 * READINGS


def test_deduplication_keeps_partition_size_bounded(readings, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 4000)
    partition_sizes = [
        size
        for _, size in deduplicate_readings(readings)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == READINGS and max(partition_sizes) < 10_000


def assert_scans_do_not_buffer(stages: list[StageMetrics]) -> None:
    assert {
        stage.memory
        for stage in stages
        if stage.scanned and stage.shuffled > READINGS / 2
    } == {0}


def test_threshold_suggestion_counts_values_only_after_shuffle(spark, readings):
    assert_scans_do_not_buffer(
        collect_stage_metrics(spark, lambda: run(suggest_thresholds(readings)))
    )


def test_resampling_aggregates_by_timestamp_only_after_shuffle(spark, readings):
    stages = collect_stage_metrics(spark, lambda: run(resample(readings)))
    assert_scans_do_not_buffer(stages)
    assert sum(stage.shuffled for stage in stages) < 1.1 * READINGS


def test_high_cardinality_sensor_ids_are_dictionary_encoded(spark, tmp_path):
    num_readings = 800_000
    table = Table("senders", "sensor_id STRING")
    folders.write(
        make_round_robin_readings(spark, num_readings, 40_000),
        table,
        str(tmp_path / "rows"),
        rebalance=False,
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 5 * num_readings
    )


def test_daily_partitions_are_written_without_sorting(spark, readings, tmp_path):
    stages = collect_stage_metrics(
        spark,
        lambda: folders.write(
            readings, SENSOR_DATA, str(tmp_path / "days"), rebalance=False
        ),
    )
    assert stages == [StageMetrics(scanned=READINGS, shuffled=0, memory=0)]


def test_write_preserves_all_rows_when_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    unordered_df = make_round_robin_readings(spark, 48 * 20, 1).sortWithinPartitions(
        F.hash("id")
    )
    output_dir = str(tmp_path / "days")
    assert (
        len(folders.write(unordered_df, SENSOR_DATA, output_dir, rebalance=False)) == 20
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir).filter("day = date(created_at)").drop("day")
    ) == collect_sorted_rows(unordered_df)


def test_default_setting_lasts_until_outermost_exit_and_does_not_override_session(
    spark,
):
    config_key = "spark.weirwatch.example"
    with default_setting(spark, config_key, "1"):
        with default_setting(spark, config_key, "1"), default_setting(
            spark, "spark.sql.shuffle.partitions", "3"
        ):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get(config_key) == "1"
    assert (
        spark.conf.get(config_key, None) is None
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )


def assert_memory_is_bounded(spark, job) -> None:
    def measure_peak_memory(num_readings: int) -> int:
        return max(
            stage.memory
            for stage in collect_stage_metrics(
                spark,
                lambda: job(make_round_robin_readings(spark, num_readings, FLEET)),
            )
        )

    assert measure_peak_memory(15 * READINGS) < 1.2 * measure_peak_memory(READINGS)


def test_latest_readings_lookup_uses_bounded_memory(spark):
    assert_memory_is_bounded(
        spark, lambda readings_df: run(get_latest_readings(readings_df))
    )


@pytest.mark.parametrize(
    "untimed", [[], [(6, "c", "6", None, None), (7, "c", "7", None, None)]]
)
def test_returns_latest_reading_per_sensor_despite_bucket_collisions(
    spark, monkeypatch, untimed
):
    monkeypatch.setattr("weirwatch.operators.readings._SENSOR_BUCKETS", 1)
    arrivals = [("a", at(9)), ("a", at(9)), ("a", at(5)), ("b", at(1)), ("b", None)]
    rows = [
        (reading_id, sensor_id, "1", None, created_at)
        for reading_id, (sensor_id, created_at) in enumerate(arrivals, start=1)
    ]
    latest_rows = collect_sorted_rows(
        get_latest_readings(frame(spark, SENSOR_DATA, rows + untimed)),
        "sensor_id",
        "reading_id",
    )
    assert latest_rows == [("a", 2), ("b", 4), *([("c", 7)] if untimed else [])]


def test_expiry_planning_uses_bounded_memory(spark):
    assert_memory_is_bounded(spark, plan_expiry)


def test_expiry_retains_highest_id_among_latest_readings_of_inactive_sensor(readings):
    inactive_sensor_df = readings.filter("id IN (0, 1)").withColumn(
        "sensor_id", F.lit("silent")
    )
    assert collect_sorted_rows(
        plan_expiry(readings.union(inactive_sensor_df)).spared, "sensor_id", "newest.id"
    ) == [("silent", 1)]
