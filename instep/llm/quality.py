"""Filter documents by heuristic quality rules and by their host's failure rate under those rules.

Each host's failure rate is shrunk towards the mean across hosts, using a beta prior fitted to all of them. A small
host is therefore not rejected for two bad pages, while a large host's estimate stays close to its observed rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    coalesce,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
)

from instep.functions.columns import col
from instep.llm.rows import identity, pack_rows, unpack_rows
from instep.llm.text import WORD, let, null_to_empty, word_ngrams, split_words
from instep.operators.skew import Lookup
from instep.scratch import checkpoint

SYMBOL = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5

# Bounds on the prior strength, in documents. The raw estimate is infinite if hosts differ only by sampling noise.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Failing either of the first two drops a document; failing any counts against its host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        violations = [
            self.base_failed(),
            col("n_symbols") > self.max_symbols_per_word * n_words,
            col("n_dup_lines") > self.max_dup_line_share * col("n_lines"),
            ~col("word_chars").between(min_length * n_words, max_length * n_words),
        ]
        return reduce(or_, violations)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates, parameterised by ``mean`` and ``strength = alpha + beta``."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> BetaPrior:
        """Fit the prior by the method of moments, subtracting the sampling variance expected from host sizes."""
        rate = col("host_failures") / col("host_docs")
        mean, variance, mean_inv_size = host_stats.agg(
            avg(rate), var_pop(rate), avg(1 / col("host_docs"))
        ).first()
        if not variance or mean_inv_size == 1:
            return cls(mean or 0.0, _MOST_STRENGTH)
        correlation = (variance / (mean * (1 - mean)) - mean_inv_size) / (
            1 - mean_inv_size
        )
        strength = 1 / correlation - 1 if correlation > 0 else _MOST_STRENGTH
        # Round away floating-point differences caused by Spark's nondeterministic summation order.
        return cls(
            round(mean, 9),
            round(min(max(strength, _LEAST_STRENGTH), _MOST_STRENGTH), 4),
        )

    def shrink(self, n_failures: Column, n_docs: Column) -> Column:
        return (n_failures + self.mean * self.strength) / (n_docs + self.strength)


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the :func:`compute_text_metrics` fields, host statistics and quality flags for each row.

    A document is ``kept`` unless it is ``base_failed`` or its smoothed ``host_rate`` exceeds the threshold. A null or
    empty text has no words and fails. A document with a null host is evaluated on its own and has no host statistics.
    Duplicate rows each count towards their host, and ids may be null. Other columns are ignored, and empty input
    gives empty output.
    """
    return (
        _apply_quality_rules(docs, host, rules)
        .select("identity.doc_id", "*")
        .drop("identity")
    )


def keep_good_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with all columns unchanged."""
    rejected = (
        _apply_quality_rules(docs, host, rules).where(~col("kept")).select("identity")
    )
    return unpack_rows(pack_rows(docs).join(rejected, "identity", "left_anti"))


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without ``www.``, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the metrics used by the quality rules.

    It counts words and their code points, symbols, lines that contain a word, duplicates among those lines, and words
    covered by a 5-gram that occurs more than once.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(null_to_empty(text), lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(
                word_ngrams(words, REPEAT_NGRAM_SIZE), _count_words_in_repeated_ngrams
            ),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD)
    )
    return let(
        split_words(text),
        lambda words: let(lines_with_words, lambda lines: build_metrics(words, lines)),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_repeat_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (entry.words == get(ordered, index - 1).words) | (
                entry.words == get(ordered, index + 1).words
            )

        return sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, n: acc + n)

    entries = transform(
        windows, lambda ngram, index: struct(ngram.alias("words"), index.alias("start"))
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats,
        let(let(sort_array(entries), find_repeat_starts), count_covered_words),
    ).otherwise(0)


def _apply_quality_rules(
    docs: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    # Hash the host to a fixed-width join key, so the host count bounds the broadcast size in bytes.
    host_key = md5((col(host) if isinstance(host, str) else host).cast("string")).alias(
        "host"
    )
    metrics = checkpoint(
        docs.select(
            identity(docs), host_key, compute_text_metrics("text").alias("measures")
        )
    )
    flagged = metrics.select("identity", "host", "measures.*").withColumns(
        {"base_failed": rules.base_failed(), "any_failed": rules.any_failed()}
    )
    host_aggs = F.count("*").alias("host_docs"), count_if("any_failed").alias(
        "host_failures"
    )
    host_stats = Lookup.of(
        flagged.where(col("host").isNotNull()).groupBy("host").agg(*host_aggs), ["host"]
    )
    host_rate = BetaPrior.fit(host_stats.rows).shrink(
        col("host_failures"), col("host_docs")
    )
    host_passed = coalesce(host_rate <= rules.max_host_failure_rate, lit(True))
    result_cols = {"host_rate": host_rate, "kept": ~col("base_failed") & host_passed}
    return (
        host_stats.join_to(flagged, salt=col("identity"))
        .withColumns(result_cols)
        .drop("host")
    )
