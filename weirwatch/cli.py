"""Run the jobs, streams and queries of weirwatch from the command line."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from weirwatch.jobs import maintenance, summaries
from weirwatch.jobs.ingest import INGESTED_MESSAGES, REJECTS
from weirwatch.jobs.inventory import INVENTORY, add_equipment
from weirwatch.jobs.migration import import_database
from weirwatch.jobs.requests import (
    REPLIES,
    REQUEST_STATUSES,
    RULE_HISTORY,
    get_rule_report_as_of,
)
from weirwatch.jobs.setup import set_up_store
from weirwatch.operators.cleanup import RETENTION_DAYS
from weirwatch.operators.dialects import DRIVER_ALIASES
from weirwatch.plans import load_catalog
from weirwatch.plans.requests.queries import rule_report
from weirwatch.session import build_session
from weirwatch.sources.broker import subscribe
from weirwatch.sources.database import Database
from weirwatch.sources.landed import read_landed, read_messages
from weirwatch.sources.reports import export_rule_report
from weirwatch.sources.store import Store, write_table
from weirwatch.streaming import services, views
from weirwatch.streaming.runner import (
    BATCH_BYTES,
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    Trigger,
)
from weirwatch.tables import (
    BOT_REQUESTS,
    CORE_TABLES,
    RAW_MESSAGES,
    REMOVAL_REQUESTS,
    SENSOR_LABELS,
)
from weirwatch.vocabulary import TICK_INTERVAL_SECONDS

VIEWS = {
    "sensor-states": views.start_sensor_states,
    "sliding-windows": views.start_sliding_windows,
    "first-copies": views.start_deduplication,
    "log-bursts": views.start_burst_detection,
    "rule-states": views.start_rule_states,
}
SUMMARIES = {
    "enriched-readings": summaries.publish_enriched_readings,
    "clean-readings": summaries.publish_clean_readings,
    "hourly-figures": summaries.publish_hourly_figures,
    "hourly-activity": summaries.publish_hourly_activity,
    "daily-summary": summaries.build_daily_summary,
}
LANDED_TABLES = (RAW_MESSAGES, BOT_REQUESTS, REMOVAL_REQUESTS)
APPENDED_TABLES = {
    table.name: table
    for table in (
        *CORE_TABLES,
        REJECTS,
        INGESTED_MESSAGES,
        REQUEST_STATUSES,
        REPLIES,
        RULE_HISTORY,
    )
}


def _build_trigger(given: Namespace) -> Trigger:
    return Trigger(
        (PROCESSING_TIME_TRIGGER if given.follow else AVAILABLE_NOW_TRIGGER).timing,
        given.batch_bytes,
    )


def _setup(spark: SparkSession, given: Namespace) -> None:
    """Create the store's missing tables and seed the empty ones."""
    store = set_up_store(spark, given.store)
    if given.labels:
        labels = spark.read.csv(
            given.labels,
            SENSOR_LABELS.schema,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        write_table(store, SENSOR_LABELS, labels)


def _import_database(spark: SparkSession, given: Namespace) -> None:
    """Copy the eight core tables of a relational database into the store."""
    import_database(
        spark,
        Database(**json.loads(Path(given.connection).read_text(encoding="utf-8"))),
        given.store,
    )


def _land(spark: SparkSession, given: Namespace) -> None:
    """Land the payloads of a Kafka topic as message files."""
    records = subscribe(spark, given.servers, given.topic)
    services.start_landing(
        records, given.folder, _build_trigger(given)
    ).awaitTermination()


def _ingest(spark: SparkSession, given: Namespace) -> None:
    """Load landed gateway messages into the store."""
    aliases = DRIVER_ALIASES if given.second_dialect else None
    services.start_ingest(
        spark, given.folder, given.store, aliases, _build_trigger(given)
    ).awaitTermination()


def _serve(spark: SparkSession, given: Namespace) -> None:
    """Apply landed chat requests to the subscribers and rules, and write the replies."""
    services.start_request_service(
        spark, given.folder, given.store, _build_trigger(given)
    ).awaitTermination()


def _alert(spark: SparkSession, given: Namespace) -> None:
    """Check all rules on a timer and write notifications to the outbox."""
    services.start_alert_timer(
        spark, given.store, given.every, given.by_label, given.once
    ).awaitTermination()


def _view(spark: SparkSession, given: Namespace) -> None:
    """Keep a derived table current from landed files."""
    VIEWS[given.name](
        spark, given.folder, given.store, _build_trigger(given)
    ).awaitTermination()


def _summarize(spark: SparkSession, given: Namespace) -> None:
    """Rebuild a derived table from the stored readings."""
    SUMMARIES[given.name](Store(spark, given.store))


def _merge_summary(spark: SparkSession, given: Namespace) -> None:
    """Merge landed messages into the daily summary."""
    summaries.merge_into_daily_summary(
        Store(spark, given.store), read_messages(spark, given.folder)
    )


def _add_equipment(spark: SparkSession, given: Namespace) -> None:
    """Register the gateways and sensors in a folder of inventory rows."""
    add_equipment(read_landed(spark, given.folder, INVENTORY), given.store)


def _remove(spark: SparkSession, given: Namespace) -> None:
    """Remove the environments, gateways, sensors and types named in a folder of removal requests."""
    store = Store(spark, given.store)
    requests = read_landed(spark, given.folder, REMOVAL_REQUESTS)
    maintenance.remove_equipment(store, requests)
    maintenance.retire_sensor_types(store, requests)


def _archive(spark: SparkSession, given: Namespace) -> None:
    """Move old readings to the archive table."""
    maintenance.archive_old_readings(Store(spark, given.store), given.keep_days)


def _compact(spark: SparkSession, given: Namespace) -> None:
    """Rewrite a table as few files, and print the folders that the store no longer uses."""
    store = Store(spark, given.store)
    maintenance.compact(store, APPENDED_TABLES[given.name])
    print(*store.superseded_paths(APPENDED_TABLES[given.name]), sep="\n")


def _export_rules(spark: SparkSession, given: Namespace) -> None:
    """Write the rule report as CSV to a new folder."""
    if given.as_of is None:
        rule_report(spark, given.store, given.folder)
    else:
        export_rule_report(
            get_rule_report_as_of(Store(spark, given.store), given.as_of), given.folder
        )


def _query(spark: SparkSession, given: Namespace) -> None:
    """Run a query on a store or export, which it does not change."""
    store = Store(spark, given.store)
    landed = {
        table: folder
        for table in LANDED_TABLES
        if (folder := getattr(given, table.name))
    }
    if landed:
        store = store.branch(
            *filter(store.has, (*CORE_TABLES, SENSOR_LABELS)), landed=landed
        )
    result = load_catalog()[given.name](spark, store.location)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    """The commands and their arguments."""
    parser = ArgumentParser(prog="weirwatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable,
        *positionals: str,
        names: Sequence[str] = (),
        streams: bool = False,
    ) -> ArgumentParser:
        purpose = inspect.getdoc(run)
        own = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"), help=purpose, description=purpose
        )
        own.set_defaults(run=run)
        if names:
            own.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for positional in positionals:
            own.add_argument(positional)
        if streams:
            own.add_argument(
                "--follow", action="store_true", help="keep running after catching up"
            )
            own.add_argument(
                "--batch-bytes",
                type=int,
                default=BATCH_BYTES,
                help="most bytes of files in one batch",
            )
        return own

    command(_setup, "store").add_argument(
        "--labels", help="CSV file with the columns sensor_id and label"
    )
    command(_import_database, "connection", "store")
    command(_land, "servers", "topic", "folder", streams=True)
    ingest = command(_ingest, "folder", "store", streams=True)
    ingest.add_argument(
        "--second-dialect",
        action="store_true",
        help="also accept the second firmware dialect",
    )
    command(_serve, "folder", "store", streams=True)
    alert = command(_alert, "store")
    alert.add_argument(
        "--every",
        type=int,
        default=TICK_INTERVAL_SECONDS,
        help="seconds between two checks",
    )
    alert.add_argument(
        "--by-label", action="store_true", help="match rules by label, not by sensor id"
    )
    alert.add_argument("--once", action="store_true", help="run one check and stop")
    command(_view, "folder", "store", names=list(VIEWS), streams=True)
    command(_summarize, "store", names=list(SUMMARIES))
    command(_merge_summary, "folder", "store")
    command(_add_equipment, "folder", "store")
    command(_remove, "folder", "store")
    command(_archive, "store").add_argument(
        "--keep-days", type=int, default=RETENTION_DAYS
    )
    command(_compact, "store", names=list(APPENDED_TABLES))
    export = command(_export_rules, "store", "folder")
    export.add_argument(
        "--as-of",
        type=int,
        metavar="SEQ",
        help="the rules as they stood at this request",
    )
    query = command(_query, "store", names=list(load_catalog()))
    query.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else its first rows are shown",
    )
    for table in LANDED_TABLES:
        query.add_argument(
            f"--{table.name.replace('_', '-')}",
            metavar="FOLDER",
            help="landed files of this input",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    given = build_parser().parse_args(arguments)
    given.run(build_session(), given)
