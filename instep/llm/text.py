"""Column expressions for word splitting, shingling and hashing. A null text is treated as empty."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    greatest,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sha2,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression each time a lambda references it, which makes array operations quadratic.
    """
    return transform(array(value), lambda x: body(x))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_utf8(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def to_valid_utf8(text: Column | str) -> Column:
    """Like :func:`to_utf8`, but replace invalid UTF-8 sequences, which Spark strings can contain, with U+FFFD."""
    return to_utf8(make_valid_utf8(text))


def sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return regexp_count(null_to_empty(text), lit(WORD)).cast("long")


def word_ngrams(words: Column, size: int) -> Column:
    """Return all space-joined n-grams of ``size`` words, in order. Bind ``words`` with :func:`let` first."""
    first_words = F.slice(words, 1, greatest(F.size(words) - (size - 1), lit(0)))
    return transform(
        first_words,
        lambda word, i: concat_ws(" ", word, *(words[i + n] for n in range(1, size))),
    )


def shingle_hashes(text: Column | str, size: int) -> Column:
    """Return the XXH64 hash (seed 42) of each shingle of ``size`` words.

    A shorter text produces a single shingle, and a text without words produces none.
    """

    def build_shingles(words: Column) -> Column:
        is_short = F.size(words).between(1, size - 1)
        return when(is_short, array(array_join(words, " "))).otherwise(
            word_ngrams(words, size)
        )

    return transform(
        let(split_words(text), build_shingles), lambda shingle: xxhash64(shingle)
    )


def interleave(gaps: Column, values: Column) -> Column:
    """Concatenate ``gaps[0] + values[0] + gaps[1] + ...`` into a string, up to the end of the longer array."""
    return array_join(
        zip_with(gaps, values, lambda gap, value: concat_ws("", gap, value)), ""
    )
