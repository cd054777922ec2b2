"""Group and deduplicate near-duplicate documents using SimHash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct

from instep.functions.columns import col
from instep.llm.rows import fetch, unpack_rows
from instep.llm.simhash.components import connected_components
from instep.llm.simhash.fingerprint import compute_simhashes
from instep.llm.simhash.links import find_edges
from instep.operators.skew import Lookup
from instep.scratch import checkpoint, loop_storage


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 2048
) -> DataFrame:
    """Return one row per input row: ``doc_id``, its ``fingerprint`` as a long, and the ``component_id`` of its group.

    Groups are connected components of fingerprints within Hamming distance ``radius``, labelled by their minimum id.
    ``bucket_size`` limits how many fingerprints are compared pairwise; it does not affect the result.

    Null, empty and blank texts have fingerprint zero, so they share a group. Identical rows count as duplicates. Rows
    with a null id are included, but ``component_id`` is null only if every id in the group is null. Other columns are
    ignored, and empty input produces empty output.
    """
    groups = group_fingerprints(
        checkpoint(compute_simhashes(docs, shingle_words)), radius, bucket_size
    )
    return groups.select(
        "identity.doc_id", "fingerprint", col("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 2048
) -> DataFrame:
    """Keep only the row with the minimum id in each of the :func:`near_duplicate_groups`, with all its columns.

    Ties between equal ids are broken by row hash, so exactly one row is kept per group.
    """
    groups = group_fingerprints(
        checkpoint(compute_simhashes(docs, shingle_words)), radius, bucket_size
    )
    return unpack_rows(
        fetch(
            docs,
            groups.where(col("identity") == col("leader"))
            .select("identity")
            .distinct(),
        )
    )


def group_fingerprints(df: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Add ``leader``, the identity of the group's representative, to each ``(identity, fingerprint)`` row."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    sort_key = struct(col("identity", "doc_id").isNull().alias("lacks_id"), "identity")
    with loop_storage(df.sparkSession) as materialize:
        nodes = materialize(
            df.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first"), count("*").alias("rows")
            )
        )
        roots = connected_components(
            find_edges(nodes, radius, bucket_size, materialize), materialize
        )
        labelled = nodes.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        labelled = materialize(
            labelled.withColumn("root", coalesce("root", "fingerprint"))
        )

        # Most documents are in singleton groups, which can be left out of the lookup.
        groups = labelled.groupBy("root").agg(
            F.min("first").identity.alias("leader"), F.sum("rows").alias("rows")
        )
        root_lookup = Lookup.of(groups.where("rows > 1").drop("rows"), ["root"])
        leaders = root_lookup.join_to(
            labelled, salt=col("fingerprint"), how="inner"
        ).select("fingerprint", "leader")
        leader_lookup = Lookup.of(leaders, ["fingerprint"])
    return leader_lookup.join_to(df, salt=col("identity")).withColumn(
        "leader", coalesce("leader", "identity")
    )
