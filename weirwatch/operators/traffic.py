"""Audits of all raw messages, including rejected ones: data quality, field profiles and credential exposure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import lookup, with_expensive_columns
from weirwatch.functions.numbers import to_number
from weirwatch.functions.payloads import (
    STRING_TAG,
    may_contain_any,
    with_json_body,
    with_tagged_body,
)
from weirwatch.functions.times import to_day
from weirwatch.operators.joins import skewed_lookup_join
from weirwatch.operators.messages import normalize_messages, parse_messages
from weirwatch.session import materialize

# Secrets in announcement payloads, as a mapping of parent object to field name.
SECRET_FIELDS = {"git": "token", "broker_mqtt": "pass"}

_TYPE_BY_INITIAL = {
    STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def summarize_message_quality(raw: DataFrame) -> DataFrame:
    """Count messages, payload bytes, rejections, retries and resends per gateway and day.

    Every duplicate of a payload is a resend, so it is enough to count each distinct payload on
    the day it first appeared. A single aggregation computes both that and the daily counts, and
    shuffles digests instead of payloads.
    """
    messages = normalize_messages(
        parse_messages(raw, "uuid_gateway STRING", "tries STRING")
    ).select(
        "seq",
        F.coalesce("gateway_id", "body.uuid_gateway").alias("gateway_id"),
        to_day("received_at").alias("day"),
        to_day("received_at").alias("sent_on"),
        F.unhex(F.sha2("payload", 256)).alias("digest"),
        F.octet_length("payload").alias("size"),
        F.col("reject_reason").isNotNull().alias("is_rejected"),
        (to_number(F.col("body.tries")) > 1).alias("is_retried"),
    )
    metrics = {
        "messages": F.count("*"),
        "payload_bytes": F.sum("size"),
        "rejected": F.count_if("is_rejected"),
        "retried": F.count_if("is_retried"),
    }
    day_keys = ["gateway_id", "day"]
    payload_keys = ["gateway_id", "digest"]
    aggregated = messages.groupingSets(
        [day_keys, payload_keys], "gateway_id", "day", "digest"
    ).agg(
        F.min_by("sent_on", "seq").alias("first_day"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    daily = aggregated.groupBy("gateway_id", F.col("first_day").alias("day")).agg(
        *(
            F.sum(F.when(F.col("digest").isNull(), F.col(name))).alias(name)
            for name in metrics
        ),
        F.count("digest").alias("originals"),
    )
    return daily.withColumn("resent", F.col("messages") - F.col("originals")).drop(
        "originals"
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Return the payload count and first and last ``seq`` per message type, top-level field and JSON type."""
    parsed = with_expensive_columns(
        with_tagged_body(raw), entries=_last_entry_per_key(F.col("body"))
    )

    def strip_tag(tagged: Column) -> Column:
        return F.when(tagged.startswith(STRING_TAG), F.substr(tagged, F.lit(2)))

    message_type = F.get(
        F.filter("entries", lambda entry: entry["key"] == f"{STRING_TAG}type"), 0
    )["value"]
    value = F.col("value")
    json_type = F.coalesce(
        F.when(value.isNull(), "null"),
        lookup(value[1:1], _TYPE_BY_INITIAL),
        F.lit("number"),
    )
    return (
        parsed.withColumn("message_type", strip_tag(message_type))
        .select("seq", "message_type", F.inline("entries"))
        .groupBy(
            "message_type",
            strip_tag(F.col("key")).alias("field"),
            json_type.alias("json_type"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def _last_entry_per_key(fields: Column) -> Column:
    """Return the last map entry for each key, since ``from_json`` preserves duplicate keys."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )


def audit_credential_exposure(raw: DataFrame) -> DataFrame:
    """Report how often secrets were exposed and how widely they are shared, per gateway and field.

    Each secret is hashed in the task that parses it, so plaintext never reaches a shuffle file,
    checkpoint or result.
    """
    candidates = raw.filter(may_contain_any(F.col("payload"), *SECRET_FIELDS.values()))
    secret_schemas = [
        f"{parent} STRUCT<{name}: STRING>" for parent, name in SECRET_FIELDS.items()
    ]
    parsed = with_json_body(
        candidates, ["gateway STRUCT<uuid: STRING>", *secret_schemas]
    )
    secret_structs = (
        F.struct(
            F.lit(f"{parent}.{name}").alias("field"),
            F.col("body")[parent][name].alias("secret"),
        )
        for parent, name in SECRET_FIELDS.items()
    )
    exposures = materialize(
        parsed.select(
            F.col("body.gateway.uuid").alias("gateway_id"),
            "received_at",
            F.inline(F.array(*secret_structs)),
        )
        .filter(F.col("secret") != "")
        .groupBy("gateway_id", "field", F.sha2("secret", 256).alias("digest"))
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    exposures = exposures.withColumn("secret", F.struct("field", "digest"))
    gateway_counts = exposures.groupBy("secret").agg(
        F.count("gateway_id").alias("gateways")
    )
    return (
        skewed_lookup_join(exposures, gateway_counts, "secret", salt="gateway_id")
        .groupBy("gateway_id", "field")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("secrets"),
            F.min("first").alias("first_at"),
            F.max("last").alias("last_at"),
            F.max("gateways").alias("widest_use"),
        )
    )
