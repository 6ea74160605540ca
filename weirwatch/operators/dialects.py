"""Map the second firmware dialect, which uses different names for the same data, to the standard schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import lookup, with_expensive_columns
from weirwatch.functions.payloads import listed_objects, may_contain_any, decode_payload
from weirwatch.operators.messages import (
    DEVICE_FIELDS,
    is_sensor,
    normalize_messages,
    owner_id,
    parse_messages,
)
from weirwatch.vocabulary import IDENTIFICATION, LOG, PUBLICATION

# The second dialect's fields, and mappings from its message types and device drivers to the standard names.
DIALECT_FIELDS = (
    "date STRING",
    "uuid_sensor STRING",
    "uuid_gateway STRING",
    "sensors ARRAY<STRING>",
)
KIND_ALIASES = {"collect": PUBLICATION, "configuration": IDENTIFICATION}
DRIVER_ALIASES = {
    "driver_temp": "temperature",
    "driver_umid": "humidity",
    "driver_cond": "conductivity",
    "driver_nivel": "pressure",
    "driver_vento": "wind",
}


def adapt_second_dialect(
    parsed: DataFrame, driver_aliases: Mapping[str, str]
) -> DataFrame:
    """Translate second-dialect messages parsed with ``DIALECT_FIELDS`` and flag them in ``second_dialect``.

    Other messages pass through unchanged. A device's numeric ``type`` is ignored because the firmware's
    type ids differ from the store's.
    """
    kind, body = F.col("kind"), F.col("body")
    # Parse as a string: a log with any gateway value, even a non-object, belongs to the first dialect.
    gateway = F.from_json(decode_payload(F.col("payload")), "gateway STRING")["gateway"]
    is_second_dialect = kind.isin(*KIND_ALIASES) | (
        (kind == LOG) & body["uuid_gateway"].isNotNull() & gateway.isNull()
    )

    def resolve_driver_alias(device: Column) -> Column:
        driver = device["driver"]
        return device.withField(
            "driver", F.coalesce(lookup(driver, driver_aliases), driver)
        )

    translated = {
        "kind": F.coalesce(lookup(kind, KIND_ALIASES), kind),
        "sensor_id": body["uuid_sensor"],
        "gateway_id": F.coalesce("gateway_id", body["uuid_gateway"]),
        "time_text": F.regexp_replace(body["date"], r"\A([^ ]*+) ", "$1T"),
        "devices": F.transform(
            listed_objects("sensors", DEVICE_FIELDS), resolve_driver_alias
        ),
    }
    flagged = with_expensive_columns(
        parsed, second_dialect=F.coalesce(is_second_dialect, F.lit(False))
    )
    return flagged.withColumns(
        {
            name: F.when(F.col("second_dialect"), expr).otherwise(F.col(name))
            for name, expr in translated.items()
        }
    )


def parse_mixed_envelopes(
    raw: DataFrame, driver_aliases: Mapping[str, str]
) -> DataFrame:
    """Parse and validate messages in either dialect."""
    return normalize_messages(
        adapt_second_dialect(parse_messages(raw, *DIALECT_FIELDS), driver_aliases)
    )


def describe_second_dialect(
    raw: DataFrame, driver_aliases: Mapping[str, str]
) -> DataFrame:
    """Return one row per second-dialect message, with its translated fields or its rejection reason."""
    candidates = raw.filter(
        may_contain_any(F.col("payload"), *KIND_ALIASES, "uuid_gateway")
    )
    kind = F.col("kind")
    content_columns = {
        "owner_id": owner_id(),
        "gathered_at": F.col("gathered_at"),
        "value": F.col("value"),
        "message": F.when(kind == LOG, F.col("data")),
        "typed_devices": F.when(
            kind == IDENTIFICATION,
            F.coalesce(F.array_size(F.filter("devices", is_sensor)), F.lit(0)),
        ),
    }
    reason = F.col("reject_reason")
    accepted_columns = [
        F.when(reason.isNull(), column).alias(name)
        for name, column in content_columns.items()
    ]
    envelopes = parse_mixed_envelopes(candidates, driver_aliases).filter(
        "second_dialect"
    )
    return envelopes.select("seq", "kind", reason.alias("reason"), *accepted_columns)
