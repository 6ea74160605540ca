"""Fold assignment and class-balanced sampling for training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_CLASSES = 1024
# Before the exact cutoff, each class is downsampled to this multiple of its quota, with this minimum expected row count.
_OVERSAMPLING, _LEAST_ROWS = 2, 32


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ID string modulo ``folds`` equals ``fold``. Return false for a null ID."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % folds).eqNullSafe(fold)


def balanced_sample(
    df: DataFrame, label_col: str, item_col: str, size: Column, budget: int
) -> DataFrame:
    """Sample distinct ``(label_col, item_col)`` rows with a total ``size`` of about ``budget``, split evenly by label.

    Items are selected in hash order until their label's quota is reached, so the sample is independent
    of partitioning. Items larger than the quota are skipped, which keeps the total below twice the
    budget. A label with less data than its quota is included in full. Rows with a null label are dropped.
    Raises ``ValueError`` if there are more than ``MAX_CLASSES`` labels.
    """
    labelled_df = df.filter(F.col(label_col).isNotNull()).select(label_col, item_col)
    sizes_df = labelled_df.select(
        label_col, F.xxhash64(item_col).alias("_hash"), size.alias("_size")
    ).distinct()
    class_totals = (
        sizes_df.groupBy(label_col)
        .agg(F.sum("_size"), F.count("*"))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_totals) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    if not class_totals:
        return labelled_df
    quota = budget / len(class_totals)
    sampling_rates = F.map_from_arrays(
        F.lit([label for label, _, _ in class_totals]),
        F.lit(
            [
                max(_OVERSAMPLING * quota / max(total, 1), _LEAST_ROWS / count)
                for _, total, count in class_totals
            ]
        ),
    )
    hash_fraction = F.shiftrightunsigned(F.xxhash64(item_col), 11) / 2.0**53
    preceding_window = (
        Window.partitionBy(label_col)
        .orderBy(hash_fraction)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        labelled_df.filter(
            (hash_fraction < sampling_rates[F.col(label_col)]) & (size <= quota)
        )
        .distinct()
        .withColumn("_taken", F.sum(size).over(preceding_window))
        .filter(F.coalesce("_taken", F.lit(0)) < quota)
        .select(label_col, item_col)
    )
