"""Exact token statistics for any context limit, computed in a single pass over the corpus.

Documents are counted by encoded length, and all statistics are derived from suffix sums over that histogram.
A corpus of ``T`` tokens has at most about ``sqrt(2 T)`` distinct lengths.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, lit, when

from instep.functions.columns import col
from instep.llm.running import integer_divide, add_running_totals
from instep.scratch import checkpoint

_LENGTHS_PER_BUCKET = 16


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Return one row per distinct encoded ``length``, an expression such as ``count_pieces("text", model)``.

    * ``n_tokens``, ``n_docs``: the length and the number of documents of that length.
    * ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least this length.
    * ``truncated_tokens``: the corpus token count if every document is truncated to this length.
    * ``quantile``: the fraction of documents of at most this length.
    * ``total_docs``, ``total_tokens``: totals for the whole corpus.

    All rows are counted, including duplicates. A null length counts as 0, as does a null or empty text. Other columns
    are ignored, and empty input produces empty output.
    """
    lengths = docs.select(coalesce(length.cast("long"), lit(0)).alias("n_tokens"))
    counts = checkpoint(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    n_tokens, n_docs = col("n_tokens"), col("n_docs")
    longest_first = -integer_divide(n_tokens, _LENGTHS_PER_BUCKET), [n_tokens.desc()]
    running_totals = add_running_totals(
        counts, {"docs": n_docs, "tokens": n_tokens * n_docs}, *longest_first
    )

    longer_docs = col("docs_before")
    longer_tokens = col("tokens_before")
    return running_totals.select(
        n_tokens,
        n_docs,
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + n_tokens * n_docs).alias("tokens_at_least"),
        (col("tokens_total") - longer_tokens + n_tokens * longer_docs).alias(
            "truncated_tokens"
        ),
        ((col("docs_total") - longer_docs) / col("docs_total")).alias("quantile"),
        col("docs_total").alias("total_docs"),
        col("tokens_total").alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_cut`` and the remaining ``truncated_tokens`` for each context ``limit``.

    Each result comes from the suffix sums at the shortest length above the limit. An empty histogram produces no rows.
    """
    with_limits = histogram.withColumn(
        "limit", explode(lit(list(limits)).cast("array<long>"))
    )

    def sum_above_limit(suffix_sum_col: str) -> Column:
        return F.max(
            when(col("n_tokens") > col("limit"), col(suffix_sum_col)).otherwise(0)
        )

    tokens_cut = sum_above_limit("tokens_at_least") - col("limit") * sum_above_limit(
        "docs_at_least"
    )
    return with_limits.groupBy("limit").agg(
        sum_above_limit("docs_at_least").alias("docs_cut"),
        tokens_cut.alias("tokens_cut"),
        (F.max("total_tokens") - tokens_cut).alias("truncated_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the minimum ``n_tokens`` covering at least that share of documents."""
    # Use decimals to avoid floating-point error: 7% of 100 documents must be exactly 7.
    decimal_probs = array(*(lit(Decimal(str(p))) for p in probabilities)).cast(
        "array<decimal(16,15)>"
    )
    with_shares = histogram.withColumn("share", explode(decimal_probs))
    docs_at_most = col("total_docs") - col("docs_at_least") + col("n_docs")
    candidates = with_shares.where(docs_at_most >= col("share") * col("total_docs"))
    return candidates.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
