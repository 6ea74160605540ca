"""Process chat requests that write to the store: registering, adding a rule and deleting a rule.

Each ``resolve_*_requests`` function resolves a whole batch as if its requests were processed in ``seq``
order, and returns them with a ``status``. Table changes are derived from those outcomes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.numbers import to_number
from weirwatch.operators.joins import skewed_lookup_join, lookup_join
from weirwatch.operators.ordered import Slices, sum_of
from weirwatch.operators.registry import audit_timestamps
from weirwatch.vocabulary import (
    ADD,
    CONDITIONS,
    DELETE,
    MAX_CODE_CHARS,
    MAX_THRESHOLD_CHARS,
    START,
)

# Statuses of the requests that took effect.
REGISTERED = "registered"
CREATED = "created"
DELETED = "deleted"

TOO_LONG = "too_long"


def get_requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the requests of the given kind, deduplicated on ``seq`` to handle redelivery."""
    return requests.filter(F.col("kind") == kind).dropDuplicates(["seq"])


def assign_ids(
    outcomes: DataFrame, slices: Slices, needs_id: Column, last_id: int
) -> DataFrame:
    """Assign a sequential ``row_id`` after ``last_id`` to the rows matching ``needs_id``, in ``slices`` order."""
    counted = slices.with_totals(outcomes, row_id=sum_of(needs_id.cast("long")))
    return counted.withColumn(
        "row_id", F.when(needs_id, F.coalesce("row_id", F.lit(0)) + last_id + 1)
    )


def extract_command_argument(column_name: str) -> Column:
    """Extract the text after a command's leading slash; null if the slash is missing."""
    return F.when(
        F.col(column_name).startswith("/"), F.substr(F.col(column_name), F.lit(2))
    )


def resolve_start_requests(
    requests: DataFrame, subscribers: DataFrame, last_id: int
) -> DataFrame:
    """Classify each 'start' request as 'too_long', 'known' or 'registered', with any new id in ``row_id``."""
    start_requests = get_requests_by_kind(requests, START).select(
        "seq", "kind", "code", "received_at"
    )
    new_subscribers = (
        start_requests.groupBy("code")
        .agg(F.min("seq").alias("seq"))
        .join(subscribers, "code", "left_anti")
    )
    status = (
        F.when(F.length("code") > MAX_CODE_CHARS, TOO_LONG)
        .when(F.col("is_first"), REGISTERED)
        .otherwise("known")
    )
    flagged = start_requests.join(
        new_subscribers.select("seq", F.lit(True).alias("is_first")), "seq", "left"
    )
    outcomes = flagged.withColumn("status", status).drop("is_first")
    return assign_ids(
        outcomes,
        Slices.plan(requests, [], ["seq"]),
        F.col("status") == REGISTERED,
        last_id,
    )


def register_subscribers(outcomes: DataFrame) -> DataFrame:
    """Return the subscriber rows to insert. Existing rows are not updated, so inactive subscribers stay inactive."""
    return outcomes.filter(F.col("status") == REGISTERED).select(
        F.col("row_id").alias("id"),
        "code",
        F.lit(True).alias("active"),
        F.col("received_at").alias("created_at"),
    )


def validate_rule_requests(
    requests: DataFrame, labels: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return each 'add' request with its ``status`` and, if 'created', the rule's sensor, condition and value.

    A label should map to one sensor. If it maps to several, the lowest sensor id is used.
    """
    registered_sensors = sensors.select(
        F.col("id").alias("sensor_id"), F.lit(True).alias("registered")
    )
    sensor_by_label = labels.groupBy("label").agg(F.min("sensor_id").alias("sensor_id"))
    parsed_requests = get_requests_by_kind(requests, ADD).select(
        "seq",
        "kind",
        "code",
        "received_at",
        extract_command_argument("sensor").alias("label"),
        extract_command_argument("condition").alias("condition"),
        extract_command_argument("value").alias("value"),
    )
    condition = F.col("condition")
    value = F.col("value")
    is_invalid_value = (
        to_number(value).isNull()
        | ~value.rlike(r"\A[0-9]")
        | (F.length(value) > MAX_THRESHOLD_CHARS)
    )
    status = (
        F.when(F.col("sensor_id").isNull(), "bad_sensor")
        .when(condition.isNull() | ~condition.isin(*CONDITIONS), "bad_condition")
        .when(is_invalid_value, "bad_value")
        .when(F.col("registered").isNull(), "unknown_sensor")
        .otherwise(CREATED)
    )
    sensor_lookup = sensor_by_label.join(registered_sensors, "sensor_id", "left")
    outcomes = skewed_lookup_join(
        parsed_requests, sensor_lookup, "label", "left", salt="seq"
    ).withColumn("status", status)
    rule_cols = [
        F.when(F.col("status") == CREATED, F.col(name)).alias(name)
        for name in ("sensor_id", "condition", "value")
    ]
    return outcomes.select("seq", "kind", "code", "received_at", "status", *rule_cols)


def resolve_add_requests(
    requests: DataFrame, labels: DataFrame, sensors: DataFrame, last_id: int
) -> DataFrame:
    """Run :func:`validate_rule_requests` and assign each created rule an id in ``row_id``."""
    outcomes = validate_rule_requests(requests, labels, sensors)
    return assign_ids(
        outcomes,
        Slices.plan(requests, [], ["seq"]),
        F.col("status") == CREATED,
        last_id,
    )


def add_rules(outcomes: DataFrame) -> DataFrame:
    """Return the rule rows to insert, with the source request's ``seq`` in ``added_seq``. Duplicates are allowed."""
    return outcomes.filter(F.col("status") == CREATED).select(
        F.col("row_id").alias("id"),
        "sensor_id",
        F.lit(None).cast("long").alias("type_id"),
        "condition",
        "value",
        *audit_timestamps(F.col("received_at")),
        F.col("seq").alias("added_seq"),
    )


def validate_delete_requests(requests: DataFrame) -> DataFrame:
    """Return each 'delete' request with ``is_valid`` and the parsed ``rule_id``, which is null on overflow."""
    raw_id = extract_command_argument("value")
    is_valid = F.coalesce(raw_id.rlike(r"\A[0-9]+\z"), F.lit(False))
    rule_id = F.when(is_valid, raw_id.try_cast("long"))
    return get_requests_by_kind(requests, DELETE).select(
        "seq",
        "kind",
        "code",
        "received_at",
        is_valid.alias("is_valid"),
        rule_id.alias("rule_id"),
    )


def resolve_delete_requests(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify each 'delete' request as 'invalid', 'deleted' or 'not_found'.

    Only the first matching request deletes a rule. A rule with an ``added_seq`` was added in the
    current batch, so it only matches later requests.
    """
    delete_requests = validate_delete_requests(requests)
    added_seq = (
        F.col("added_seq") if "added_seq" in rules.columns else F.lit(None).cast("long")
    )
    existing_rules = rules.select(
        F.col("id").alias("rule_id"), added_seq.alias("since")
    )
    first_matches = (
        lookup_join(delete_requests, existing_rules, "rule_id", salt="seq")
        .filter(F.col("since").isNull() | (F.col("since") < F.col("seq")))
        .groupBy(F.col("rule_id").alias("row_id"))
        .agg(F.min("seq").alias("seq"))
    )
    status = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.col("row_id").isNull(), "not_found")
        .otherwise(DELETED)
    )
    return (
        delete_requests.join(first_matches, "seq", "left")
        .withColumn("status", status)
        .drop("is_valid")
    )


def delete_rules(rules: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return ``rules`` without those marked as deleted in ``outcomes``."""
    deleted_ids = outcomes.filter(F.col("status") == DELETED).select(
        F.col("row_id").alias("id")
    )
    return rules.join(deleted_ids, "id", "left_anti")
