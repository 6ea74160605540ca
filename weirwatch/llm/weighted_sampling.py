"""Document fingerprints by consistent weighted sampling, in Spark SQL functions alone.

A text is a set of terms, each weighted by its count. Following Ioffe, "Improved consistent sampling,
weighted minhash and L1 sketching", every term draws r, c ~ Gamma(2, 1) and b ~ Uniform(0, 1) per sample,
from hashes that ignore the document. With t = floor(ln(weight) / r + b), the term with the least
a = c / exp(r (t - b + 1)) wins. Two texts agree on the winner and its t, and so on a, with the
probability sum(min(weights)) / sum(max(weights)): their generalised Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.batches import sanitize_text

NUM_SAMPLES = 32

# Samples computed per aggregate row; many more would exceed the JVM's method size limit for compilation.
_BAND_SIZE = 16
_HEX_DIGITS = 4


def weighted_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return each document's ``keys`` and ``fingerprint``, a string of four hex digits per sample.

    Text is lowercased and tokenized on ASCII whitespace. All texts without tokens share one fingerprint.
    Rows with the same keys and text are deduplicated; null keys are allowed. Terms are counted within
    their row and partially aggregated before any shuffle, so frequent words do not cause skew.
    """
    if samples <= 0 or samples % _BAND_SIZE:
        raise ValueError(f"samples must be a positive multiple of {_BAND_SIZE}")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    doc_cols = [*key_aliases, "content"]
    words = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(r"\S+"), 0)
    terms = docs.select(
        *(docs[key].alias(name) for key, name in zip(keys, key_aliases)),
        F.xxhash64(sanitize_text()).alias("content"),
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))).alias("terms"),
    )
    min_cols = [f"least_{i}" for i in range(_BAND_SIZE)]
    digits = [
        F.lpad(F.hex(F.pmod(F.xxhash64(name), 16**_HEX_DIGITS)), _HEX_DIGITS, "0")
        for name in min_cols
    ]
    bands = (
        _compute_term_weights(terms, doc_cols)
        .withColumn("log_weight", F.when(F.col("weight") > 1, F.log("weight")))
        .withColumn("band", F.explode(F.lit(list(range(samples // _BAND_SIZE)))))
        .withColumn("seed", F.xxhash64("term", "band"))
        .groupBy(*doc_cols, "band")
        .agg(
            *(
                F.min(_compute_sample_value(i)).alias(name)
                for i, name in enumerate(min_cols)
            )
        )
        .select(
            *doc_cols, F.struct("band", F.concat(*digits).alias("digits")).alias("part")
        )
    )
    fingerprint = F.lower(
        F.array_join(F.sort_array(F.collect_list("part"))["digits"], "")
    )
    return (
        bands.groupBy(*doc_cols)
        .agg(fingerprint)
        .drop("content")
        .toDF(*keys, "fingerprint")
    )


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_HEX_DIGITS))
    matches = F.filter(
        starts,
        lambda pos: F.substring(left, pos, _HEX_DIGITS)
        == F.substring(right, pos, _HEX_DIGITS),
    )
    return F.when(F.length(left) == F.length(right), F.size(matches) / F.size(starts))


def _compute_term_weights(df: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Run-length encode the sorted ``terms`` array into one ``term`` and ``weight`` row per run."""
    terms, starts = F.col("terms"), F.col("starts")
    boundaries = F.transform(
        terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i - 1)), i)
    )
    runs = F.transform(
        starts,
        lambda start, i: F.struct(
            F.get(terms, start).alias("term"),
            (F.coalesce(F.get(starts, i + 1), F.size(terms)) - start).alias("weight"),
        ),
    )
    term_counts = df.withColumn("starts", F.array_compact(boundaries)).select(
        *keep_cols, runs.alias("runs")
    )
    return term_counts.select(*keep_cols, F.inline_outer("runs"))


def _compute_sample_value(sample_index: int) -> Column:
    """Compute a term's value of ``a`` (see the module docstring) for one sample.

    With uniform u1 to u4, r = -ln(u1 u2), b = -ln(u1) / r and c = -ln(u3 u4) are independent and
    distributed as required. Then a = c u2 (u1 u2)^t, and t is 0 whenever weight < 1 / u2, so most
    terms need only one logarithm.
    """
    u1, u2 = _hash_to_uniforms(F.xxhash64("seed", F.lit(2 * sample_index)))
    u3, u4 = _hash_to_uniforms(F.xxhash64("seed", F.lit(2 * sample_index + 1)))
    t = F.ceil((F.col("log_weight") + F.log(u2)) / -F.log(u1 * u2))
    return (
        -F.log(u3 * u4)
        * u2
        * F.when(F.col("weight") * u2 < 1, 1.0).otherwise(F.pow(u1 * u2, t))
    )


def _hash_to_uniforms(hash_col: Column) -> tuple[Column, Column]:
    """Convert the two halves of a 64-bit hash to uniform values in the open interval (0, 1)."""
    high = F.shiftrightunsigned(hash_col, 32)
    low = hash_col.bitwiseAND(2**32 - 1)
    return (high + 0.5) * 2.0**-32, (low + 0.5) * 2.0**-32
