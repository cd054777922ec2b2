"""Replace PII in document text with surrogates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from instep.functions.columns import col
from instep.llm.pii.mentions import (
    find_mentions,
    build_keyed_digest,
    format_surrogate,
    may_have_mentions,
    build_mention_pattern,
)
from instep.llm.pii.surrogates import assign_surrogates
from instep.llm.rows import pack_rows
from instep.llm.text import interleave
from instep.operators.skew import Lookup
from instep.scratch import checkpoint, loop_storage


def replace_personal_data(
    docs: DataFrame, key: str, report: str | None = None
) -> DataFrame:
    """Replace each mention of PII or a secret in ``text`` with a surrogate, preserving all rows and columns.

    Each entity maps to one unique surrogate across the corpus, formatted to match each mention. Surrogates never
    equal an original value, except that common given names are permuted within their script and gender. The result is
    deterministic for a given corpus and ``key``, and an entity gets the same surrogate in another corpus unless it
    collides there. Keep the key secret: it can be used to confirm a guessed original value.

    ``report`` names a column to add or replace, which lists the ``kind`` and ``replacement`` of each mention. Texts
    without mentions, including null and empty ones, are unchanged. Duplicate rows and null ids are preserved, and
    empty input gives empty output.
    """
    # Only texts that pass the prefilter are searched and shuffled. The rest go straight from the scan to the output.
    is_candidate = may_have_mentions(col("text"))
    candidates = docs.where(is_candidate)
    clean = docs.where(~is_candidate)

    digest = build_keyed_digest(docs.sparkSession, key)
    mentions = checkpoint(find_mentions(candidates, digest))
    with loop_storage(docs.sparkSession) as materialize:
        surrogates = Lookup.of(
            assign_surrogates(mentions, digest, materialize), ["entity"]
        )

    edit = struct(
        "position",
        "kind",
        format_surrogate(col("surrogate"), col("layout")).alias("replacement"),
    )
    joined = surrogates.join_to(mentions, salt=col("identity"), how="inner")
    # AQE can only split a partition skewed by duplicate rows if there is no aggregate directly below the join.
    edits = checkpoint(
        joined.groupBy("identity").agg(sort_array(collect_set(edit)).alias("edits"))
    )

    text, edits_col = col("row", "text"), col("edits")
    between_mentions = split(text, build_mention_pattern(text))
    rewritten = when(edits_col.isNull(), text).otherwise(
        interleave(between_mentions, edits_col.replacement)
    )
    columns = {
        name: rewritten if name.lower() == "text" else col("row", name)
        for name in docs.columns
    }
    if report:
        columns[report] = coalesce(
            transform(edits_col, lambda entry: entry.dropFields("position")), array()
        )
    packed = (
        pack_rows(candidates)
        .join(edits, "identity", "left")
        .unionByName(pack_rows(clean), allowMissingColumns=True)
    )
    return packed.select(*(expr.alias(name) for name, expr in columns.items()))
