"""Evaluate, list and audit alert rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.numbers import to_number
from weirwatch.operators.joins import skewed_lookup_join
from weirwatch.operators.ordered import Slices
from weirwatch.operators.readings import filter_not_null, valued
from weirwatch.vocabulary import ABOVE, BELOW, CONDITIONS, EQUAL

RULES_PER_PAGE = 30

# Rules with the same values in these columns always fire together.
PREDICATE_COLUMNS = ["sensor_id", "condition", "threshold"]


def meets_condition(value: Column) -> Column:
    """Check ``value`` against the row's ``condition`` and ``threshold``, with no tolerance. Never returns null."""
    condition = F.col("condition")
    threshold = F.col("threshold")
    is_met = (
        F.when(condition == EQUAL, value == threshold)
        .when(condition == BELOW, value < threshold)
        .when(condition == ABOVE, value > threshold)
    )
    return F.coalesce(is_met, F.lit(False))


def with_thresholds(rules: DataFrame) -> DataFrame:
    """Select the rule columns for joining to readings, with the threshold as raw text and as a nullable number."""
    return rules.select(
        F.col("id").alias("rule_id"),
        "sensor_id",
        "condition",
        F.col("value").alias("threshold_text"),
        to_number(F.col("value")).alias("threshold"),
    )


def get_usable_rules(rules: DataFrame) -> DataFrame:
    """Apply :func:`with_thresholds` and drop the rules that can never match a reading."""
    return filter_not_null(with_thresholds(rules), "sensor_id", "threshold").filter(
        F.col("condition").isin(*CONDITIONS)
    )


def get_distinct_predicates(rules: DataFrame) -> DataFrame:
    """Return each distinct ``PREDICATE_COLUMNS`` combination among the usable rules, with its count in ``rules``."""
    return (
        get_usable_rules(rules)
        .groupBy(*PREDICATE_COLUMNS)
        .agg(F.count("*").alias("rules"))
    )


def list_rules(rules: DataFrame) -> DataFrame:
    """Select the user-facing columns of every rule."""
    return rules.select("id", "sensor_id", "condition", "value")


def label_rules(rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``sensor`` column with the sensor's label, falling back to ``sensor_id``."""
    labelled = skewed_lookup_join(rules, labels, "sensor_id", "left")
    return labelled.withColumn("sensor", F.coalesce("label", "sensor_id")).drop("label")


def paginate_rules(rules: DataFrame, page_size: int = RULES_PER_PAGE) -> DataFrame:
    """Add 1-based ``page`` and ``line`` numbers, ordered by ``id``."""
    numbered = Slices.plan(rules, [], ["id"]).with_row_number(rules, "place")
    offset = F.col("place") - 1
    pagination_cols = {
        "page": F.floor(offset / page_size) + 1,
        "line": (offset % page_size + 1).cast("int"),
    }
    return numbered.withColumns(pagination_cols).drop("place")


def audit_rules(
    rules: DataFrame, sensors: DataFrame, labels: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return one row per rule and failed check. For duplicates, ``same_as`` is the lowest id with that predicate."""
    registered_sensors = sensors.select(
        F.col("id").alias("sensor_id"),
        F.col("type_id").alias("sensor_type"),
        F.lit(True).alias("registered"),
    )
    sensors_with_values = (
        valued(readings, "sensor_id")
        .select("sensor_id", F.lit(True).alias("measures"))
        .distinct()
    )
    first_rule_ids = (
        get_usable_rules(rules)
        .groupBy(*PREDICATE_COLUMNS)
        .agg(F.min("rule_id").alias("original"))
    )
    sensor_lookup = registered_sensors.join(labels, "sensor_id", "full").join(
        sensors_with_values, "sensor_id", "full"
    )
    predicate_key = F.struct(*PREDICATE_COLUMNS).alias("test")
    keyed_rules = rules.withColumn("threshold", to_number(F.col("value"))).select(
        "*", predicate_key
    )
    rules_with_first_id = skewed_lookup_join(
        keyed_rules, first_rule_ids.select(predicate_key, "original"), "test", "left"
    )
    enriched = skewed_lookup_join(
        rules_with_first_id, sensor_lookup, "sensor_id", "left"
    )
    checks = {
        "unknown_sensor": F.col("registered").isNull(),
        "unlabelled": F.col("label").isNull(),
        "no_values": F.col("measures").isNull(),
        "bad_condition": F.col("condition").isNull()
        | ~F.col("condition").isin(*CONDITIONS),
        "bad_threshold": F.col("threshold").isNull(),
        "type_mismatch": F.col("type_id") != F.col("sensor_type"),
        "duplicate": F.col("original") < F.col("id"),
    }
    problem = F.explode(
        F.array(*(F.when(has_problem, name) for name, has_problem in checks.items()))
    )
    violations = filter_not_null(
        enriched.select("id", "original", problem.alias("problem")), "problem"
    )
    same_as = F.when(F.col("problem") == "duplicate", F.col("original"))
    return violations.select(
        F.col("id").alias("rule_id"), "problem", same_as.alias("same_as")
    )
