from pyspark.sql.functions import expr, length, lit, nullif
from sentencepiece import SentencePieceProcessor

from instep.llm import jobs
from instep.llm.pieces import count_pieces, read_model
from instep.llm.token_counts import length_histogram, length_quantiles, truncated_totals
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, read_stored_rows


def expected_histogram(rows):
    processor = SentencePieceProcessor(model_proto=read_model())
    lengths = [len(processor.encode(text or "")) for _, text, _ in rows]
    return [
        (
            limit,
            lengths.count(limit),
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            sum(min(n, limit) for n in lengths),
            sum(n <= limit for n in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in set(lengths)
    ]


def test_token_counts_handle_edge_cases(odd_docs, no_docs):
    assert_rows_equal(
        length_histogram(odd_docs, count_pieces("text", read_model())),
        expected_histogram(EDGE_CASE_ROWS),
    )
    empty_df = length_histogram(no_docs, length("text"))
    assert (
        empty_df.isEmpty()
        and truncated_totals(empty_df, [8]).isEmpty()
        and length_quantiles(empty_df, [0.5]).isEmpty()
    )


def test_truncated_totals_and_quantiles_are_exact(spark):
    lengths = sorted(n * n % 211 for n in range(100))
    histogram = length_histogram(
        spark.range(100), nullif(expr("id * id % 211"), lit(0))
    )
    limits, percents = range(215), [0, 7, 50, 99, 100]
    truncation_stats = [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
        )
        for limit in limits
    ]
    assert_rows_equal(
        truncated_totals(histogram, limits),
        [(*row, sum(lengths) - row[2]) for row in truncation_stats],
    )
    expected = [(percent / 100, lengths[max(percent - 1, 0)]) for percent in percents]
    assert_rows_equal(
        length_quantiles(histogram, [percent / 100 for percent in percents]), expected
    )


def test_histogram_job_counts_all_rows(spark, corpus_dir):
    assert_rows_equal(
        jobs.token_length_histogram(spark, corpus_dir),
        expected_histogram(read_stored_rows(corpus_dir)),
    )
