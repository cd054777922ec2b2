"""Find PII mentions and reduce each to a keyed digest and a format, so intermediate results store no raw PII."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    upper,
    when,
)

from instep.functions.columns import col, is_true
from instep.llm.pii.kinds import (
    TRIGGER_CHAR_PATTERN,
    PII_KINDS,
    REGEX_KINDS,
    PiiKind,
    dispatch_by_kind,
)
from instep.llm.pii.names import NAME_WORD, PERSON, PERSON_PREFILTER
from instep.llm.pii.templates import split_characters
from instep.llm.rows import identity
from instep.llm.text import interleave, let
from instep.session import create_local_df

Digest = Callable[[Column], Column]

_ALPHANUMERIC = r"[\p{L}\p{N}]"
_NEVER_MATCH = "(?!)"
_SEPARATOR = r"[^\p{L}\p{N}]"
# Bearer tokens are the only regex kind that starts with a plain word, so most words can skip all further checks.
_NOT_PLAIN_WORD = r"(?!(?!Bearer )\p{L}*+[.,]?\s(?![=:]))"
_ANY_REGEX_KIND = (
    f"{_NOT_PLAIN_WORD}(?:{'|'.join(kind.pattern_in_text for kind in REGEX_KINDS)})"
)


def build_keyed_digest(spark: SparkSession, key: str) -> Digest:
    """Return a function that computes a keyed hash of a row's ``kind`` and a canonical value.

    The key is passed as a scalar subquery, since a literal would be exposed in query plans and logs.
    """
    secret = create_local_df(
        spark, "secret string", [(hashlib.sha256(key.encode()).hexdigest(),)]
    ).scalar()
    # Truncating SHA-256 to 128 bits prevents length extension attacks.
    return lambda value: left(
        sha2(concat_ws(":", secret, col("kind"), value), 256), lit(32)
    )


def may_have_mentions(text: Column) -> Column:
    """Prefilter texts at a fraction of the cost of a full search, with no false negatives and few false positives."""
    prefilters = "|".join(kind.clue for kind in REGEX_KINDS if kind.clue)
    full_patterns = "|".join(
        kind.pattern_in_text for kind in REGEX_KINDS if not kind.clue
    )
    word_start = rf"(?<!{_ALPHANUMERIC})(?:(?=\p{{Lu}})(?:{PERSON_PREFILTER})|(?!\p{{Lu}})(?:{full_patterns}))"
    return is_true(
        text.rlike(f"(?={TRIGGER_CHAR_PATTERN})(?:{prefilters}|{word_start})")
    )


def build_mention_pattern(text: Column) -> Column:
    """Build a per-text regex that matches all regex kinds and each part of a detected name, even on its own."""
    person_names = array_join(regexp_extract_all(text, lit(PERSON), 1), " ")
    name_parts = reverse(
        sort_array(array_distinct(regexp_extract_all(person_names, lit(NAME_WORD), 0)))
    )
    alternation = array_join(array_append(name_parts, _NEVER_MATCH), "|")
    case_variants = let(
        alternation, lambda pattern: concat_ws("|", pattern, upper(pattern))
    )
    name_pattern = concat(lit(r"|(?=\p{Lu})(?:"), case_variants, lit(")"))
    return concat(
        lit(f"(?<!{_ALPHANUMERIC})(?:{_ANY_REGEX_KIND}"),
        name_pattern,
        lit(f")(?!{_ALPHANUMERIC})"),
    )


def find_mentions(docs: DataFrame, digest: Digest) -> DataFrame:
    """Return one row per mention, with its document's ``identity`` and its ``position`` among that document's mentions.

    Each row also has the ``kind``, the ``entity`` digest, the surrogate ``template`` and the mention's ``layout``.
    """
    matches = regexp_extract_all("text", build_mention_pattern(col("text")), 0)
    exploded = docs.select(identity(docs), "text").select(
        "identity", posexplode(matches).alias("position", "mention")
    )
    mention, lead, value, ending, canonical = map(
        col, ["mention", "lead", "value", "ending", "canonical"]
    )

    def extract_group(index: int) -> Column:
        return dispatch_by_kind(
            lambda kind: regexp_extract(
                mention, f"^({kind.lead})({kind.value})$", index
            )
        )

    def canonicalize(kind: PiiKind) -> Column:
        stem = left(value, length(value) - length(ending))
        return kind.canonical(
            regexp_replace(stem, _SEPARATOR, "") if kind.grouped else stem
        )

    parsed = (
        exploded.withColumn(
            "kind",
            coalesce(
                *(when(mention.rlike(f"^(?:{k.pattern})$"), k.name) for k in PII_KINDS)
            ),
        )
        .withColumns({"lead": extract_group(1), "value": extract_group(2)})
        .withColumn(
            "ending",
            dispatch_by_kind(lambda kind: regexp_extract(value, f"{kind.ending}$", 0)),
        )
        .withColumn("canonical", dispatch_by_kind(canonicalize))
    )
    separators = when(
        dispatch_by_kind(lambda kind: lit(kind.grouped)), split(value, _ALPHANUMERIC)
    )
    is_upper = (value == upper(value)) & (canonical != upper(canonical))
    return parsed.select(
        "identity",
        "position",
        "kind",
        digest(canonical).alias("entity"),
        dispatch_by_kind(lambda kind: kind.template(canonical)).alias("template"),
        struct(
            lead, separators.alias("separators"), is_upper.alias("is_upper"), ending
        ).alias("layout"),
    )


def format_surrogate(surrogate: Column, layout: Column) -> Column:
    """Apply the original mention's case, separators, prefix and suffix to a surrogate."""
    cased = when(layout.is_upper, upper(surrogate)).otherwise(surrogate)
    with_separators = coalesce(
        interleave(layout.separators, split_characters(cased)), cased
    )
    return concat(layout.lead, with_separators, layout.ending)
