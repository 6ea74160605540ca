"""Human-readable report exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the rule report and their Portuguese headers.
RULE_REPORT_HEADERS = {
    "id": "ID",
    "sensor": "Sensor",
    "condition": "Condição",
    "value": "Valor",
    "page": "Página",
    "line": "Linha",
}


def export_rule_report(paginated_rules: DataFrame, output_folder: str) -> None:
    """Write paginated rules as UTF-8 CSV files whose names sort in page order.

    ``output_folder`` must not exist yet. Whitespace is preserved, and null is distinct from ``""``.
    """
    sorted_rules = paginated_rules.orderBy("page", "line")
    sorted_rules.select(
        *(F.col(name).alias(header) for name, header in RULE_REPORT_HEADERS.items())
    ).write.csv(
        output_folder,
        header=True,
        encoding="UTF-8",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
