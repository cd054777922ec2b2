"""Assign each entity in a corpus a unique surrogate that does not collide with an original value."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    first,
    lead,
    lit,
    regexp_replace,
    struct,
    xxhash64,
)

from instep.functions.columns import col
from instep.llm.pii.kinds import FAMILY_NAME, GIVEN_NAME, dispatch_by_kind
from instep.llm.pii.mentions import Digest
from instep.llm.pii.names import GIVEN_NAMES
from instep.llm.pii.templates import fill_template
from instep.session import create_local_df

_DRAWS_PER_RETRY = 8
_SAME_LENGTH_ATTEMPTS = 3


def assign_surrogates(
    mentions: DataFrame, digest: Digest, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the mapping from each ``entity`` to its ``surrogate``.

    Candidates are seeded by the entity digest and rejected if they equal an original value or are already assigned.
    If several entities generate the same candidate, the smallest digest wins. Unassigned entities retry. If a format
    is so close to exhaustion that three attempts fail, the template grows with each further attempt, since a longer
    value is less harmful than merging two entities.
    """
    originals = materialize(
        mentions.where(col("kind") != GIVEN_NAME.name)
        .select("entity", "kind", "template")
        .distinct()
    )
    assigned = _build_given_name_mapping(mentions.sparkSession, digest)
    as_family_names = assigned.withColumn("kind", lit(FAMILY_NAME.name)).select(
        digest(col("surrogate"))
    )
    pending = originals
    reserved = originals.select(col("entity").alias("claim")).union(as_family_names)
    for attempt in count():
        if pending.isEmpty():
            return assigned
        candidates = _generate_candidates(pending, attempt).withColumn(
            "claim", digest(col("surrogate"))
        )
        available = candidates.join(reserved, "claim", "left_anti")
        deduplicated = available.groupBy("claim", "surrogate").agg(
            F.min("entity").alias("entity")
        )
        selected = deduplicated.groupBy("entity").agg(
            F.min(struct("claim", "surrogate")).alias("choice")
        )
        resolved = materialize(selected.select("entity", "choice.*"))
        assigned = assigned.unionByName(resolved.drop("claim"))
        reserved = reserved.union(resolved.select("claim"))
        pending = materialize(pending.join(resolved, "entity", "left_anti"))


def _generate_candidates(entities: DataFrame, attempt: int) -> DataFrame:
    """Generate one candidate per entity on the first attempt, which nearly always succeeds, and several on retries."""
    last_placeholders = r"(\p{Co}{1,2})(?=\P{Co}*$)"
    template = regexp_replace(
        "template",
        last_placeholders,
        "$1" * max(attempt + 2 - _SAME_LENGTH_ATTEMPTS, 1),
    )
    exploded = entities.withColumn(
        "draw", explode(lit(list(range(_DRAWS_PER_RETRY if attempt else 1))))
    )
    filled = exploded.withColumn(
        "drawn", fill_template(template, xxhash64("entity", lit(attempt), "draw"))
    )
    return filled.select(
        "entity",
        "kind",
        dispatch_by_kind(lambda kind: kind.completed(col("drawn"))).alias("surrogate"),
    )


def _build_given_name_mapping(spark: SparkSession, digest: Digest) -> DataFrame:
    """Map each known given name to the next of the same script and gender in keyed digest order, wrapping around."""
    rows = [
        (GIVEN_NAME.name, *group, name)
        for group, names in GIVEN_NAMES.items()
        for name in names
    ]
    names_df = create_local_df(
        spark, "kind string, script string, gender string, name string", rows
    )
    window = Window.partitionBy("script", "gender").orderBy("entity")
    next_name = coalesce(lead("name").over(window), first("name").over(window))
    return names_df.withColumn("entity", digest(col("name"))).select(
        "entity", next_name.alias("surrogate")
    )
