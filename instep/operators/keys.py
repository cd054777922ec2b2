"""Primary key validation and candidate key profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from instep.errors import KeyConflict
from instep.functions.columns import any_null, col, cols

# An HLL sketch with 2^16 registers has a 0.4% standard error, so a valid key is well within the 3% + 3 row tolerance.
_HLL_LG_CONFIG_K = 16
_MIN_DISTINCT_PERCENT = 97
_TOLERANCE_ROWS = 3


def find_key_conflicts(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return keys that are duplicated (``repeated``) or contain a null (``null_key``), with row counts in ``holders``.

    ``extra_aggs`` are additional aggregates over the conflicting rows, such as the minimum id.
    """
    reason = when(any_null(key), "null_key").when(count("*") > 1, "repeated")
    key_counts = df.groupBy(*cols(key)).agg(
        reason.alias("reason"), count("*").alias("holders"), *extra_aggs
    )
    return key_counts.where(isnotnull("reason"))


def require_valid_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`KeyConflict` if the key has null or duplicate values. An empty key is always valid."""
    if not key:
        return
    key_aliases = [f"__key{index}" for index in range(len(key))]
    if conflict := find_key_conflicts(
        df.select(*cols(key)).toDF(*key_aliases), key_aliases
    ).first():
        raise KeyConflict(
            f"{list(key)} cannot be the key: {conflict.holders} rows hold {conflict[: len(key)]}"
        )


def profile_key_candidates(
    df: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Profile candidate keys in one scan without shuffling the rows. A valid key is always marked ``plausible``."""
    hashes = df.select(
        *(
            when(~any_null(columns), xxhash64(*cols(columns))).alias(",".join(columns))
            for columns in candidates
        )
    )
    profiles = hashes.agg(
        array(*map(_profile_candidate, hashes.columns)).alias("profiles")
    ).select(inline("profiles"))
    is_approx_unique = (col("est_distinct") + _TOLERANCE_ROWS) * 100 >= col(
        "total_rows"
    ) * _MIN_DISTINCT_PERCENT
    return profiles.withColumn("plausible", (col("null_rows") == 0) & is_approx_unique)


def _profile_candidate(candidate: str) -> Column:
    return struct(
        lit(candidate).alias("candidate"),
        count("*").alias("total_rows"),
        count_if(col(candidate).isNull()).alias("null_rows"),
        hll_sketch_estimate(hll_sketch_agg(col(candidate), _HLL_LG_CONFIG_K)).alias(
            "est_distinct"
        ),
    )
