"""Build the bot's replies to each kind of chat request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import lookup, union_by_name
from weirwatch.functions.wording import (
    FOLLOW_UP_PROMPTS,
    REPORT_TITLE,
    WELCOME_TEMPLATE,
    format_conditions,
    format_rule_reply,
)
from weirwatch.operators.conditions import answer_snapshot_requests
from weirwatch.operators.ordered import Slices, sum_of
from weirwatch.operators.requests import (
    CREATED,
    DELETED,
    TOO_LONG,
    extract_command_argument,
    get_requests_by_kind,
)
from weirwatch.operators.rules import RULES_PER_PAGE
from weirwatch.session import materialize
from weirwatch.vocabulary import ADD, DELETE, LIST, SNAPSHOT, START, WEATHER_TYPES


def build_rule_replies(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Build the ``message`` for each add or delete request, with a ``follow_up`` prompt for invalid input."""
    rule_requests = requests.filter(F.col("kind").isin(ADD, DELETE)).dropDuplicates(
        ["seq"]
    )
    message = format_rule_reply(
        F.col("status"), extract_command_argument("value")
    ).alias("message")
    follow_up = lookup(F.col("status"), FOLLOW_UP_PROMPTS).alias("follow_up")
    return rule_requests.join(statuses.select("seq", "status"), "seq").select(
        "seq", "code", "kind", message, follow_up
    )


def answer_list_requests(
    requests: DataFrame, initial_rules: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Compute the number of ``rules`` and ``pages`` as of each list request."""
    count_delta = lookup(F.col("status"), {CREATED: 1, DELETED: -1}).alias("growth")
    events = materialize(
        union_by_name(
            [
                get_requests_by_kind(requests, LIST),
                statuses.select("seq", count_delta).dropna(),
            ]
        )
    )
    running_totals = Slices.plan(events, [], ["seq"]).with_totals(
        events, grown=sum_of(F.col("growth"))
    )
    rule_count = initial_rules.agg(F.count("*")).scalar() + F.coalesce(
        "grown", F.lit(0)
    )
    return running_totals.filter(F.col("kind") == LIST).select(
        "seq",
        "code",
        "received_at",
        rule_count.alias("rules"),
        F.ceil(rule_count / RULES_PER_PAGE).alias("pages"),
    )


def build_all_replies(
    requests: DataFrame,
    statuses: DataFrame,
    initial_rules: DataFrame,
    readings: DataFrame,
    sensors: DataFrame,
) -> DataFrame:
    """Build one ``reply`` per request across all five kinds, given the ``statuses`` of the write requests."""
    welcome = F.when(
        F.col("status") != TOO_LONG, F.format_string(WELCOME_TEMPLATE, "code")
    )
    conditions = format_conditions(
        F.col("measured_at"),
        *(F.col(weather_type.name) for weather_type in WEATHER_TYPES)
    )
    start_results = get_requests_by_kind(requests, START).join(
        statuses.select("seq", "status"), "seq"
    )
    snapshot_results = answer_snapshot_requests(requests, readings, sensors)
    list_results = answer_list_requests(requests, initial_rules, statuses)
    replies = [
        start_results.withColumn("reply", welcome),
        snapshot_results.withColumns({"kind": F.lit(SNAPSHOT), "reply": conditions}),
        list_results.withColumns(
            {
                "kind": F.lit(LIST),
                "reply": F.lit(REPORT_TITLE),
                "rule_count": F.col("rules"),
            }
        ),
        build_rule_replies(requests, statuses).withColumnRenamed("message", "reply"),
    ]
    return union_by_name(replies).select(
        "seq", "kind", "code", "reply", "follow_up", "rule_count"
    )
