from collections import Counter

import duckdb
import numpy as np
import pytest

from instep.llm import jobs, jobs_sql
from instep.llm.quality import (
    BetaPrior,
    extract_host,
    evaluate_quality,
    keep_good_documents,
)
from instep.session import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    documents_from_texts,
    random_text,
    read_stored_rows,
    words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id, text, _source=None):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_at_boundary_values(spark):
    texts = [
        "a b c d e " * 2 + random_text(1, 40),
        "a b c d e " * 2 + random_text(1, 39),
        "x " * 5,
        "x " * 6,
        "a b c d e f z a b c d e y b c d e f",
        "same\n\nsame\n \n \nsame \nsame\r\nSame\n<#*$%&|> @\u00a0x y",
        random_text(2, 9),
        random_text(2, 10),
    ]
    expected = [expected_metrics(*row) for row in enumerate(texts)]
    assert_rows_equal(
        evaluate_quality(documents_from_texts(spark, texts)).select(METRIC_COLUMNS),
        expected,
    )


def test_rejects_all_pages_of_spam_host_and_smooths_small_host_rate(spark, slicing):
    host_counts = {f"fine{n}": (36 + n % 3, 4 - n % 3) for n in range(30)}
    host_counts |= {"spam": (10, 70), "small": (1, 2), None: (1, 9)}
    spam = " ".join(f"{word}$$$" for word in words(random_text(0, 30)))
    rows = [
        (1, text, host)
        for host, (n_pass, n_fail) in host_counts.items()
        for text in [random_text(1, 30)] * n_pass + [spam] * n_fail
    ]
    quality_df = evaluate_quality(documents(spark, rows))
    assert_rows_equal(
        quality_df.where("NOT kept").groupBy("host_docs", "host_failures").count(),
        [(80, 70, 80)],
    )
    assert 0.15 < quality_df.where("host_docs = 3").first().host_rate < 0.5
    assert quality_df.where("host_rate IS NULL").count() == 10


def test_fit_recovers_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    hosts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(3, 9, len(sizes))).tolist()
    )
    prior = BetaPrior.fit(
        create_local_df(spark, "host_docs long, host_failures long", list(hosts))
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.25, 12), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[], [(5, 5)], [(1, 0), (1, 1)], [(9, 0), (4, 0)], [(50, 0), (50, 50)]]
)
def test_fit_returns_valid_prior_for_degenerate_input(spark, hosts):
    prior = BetaPrior.fit(
        create_local_df(spark, "host_docs long, host_failures long", hosts)
    )
    assert 0 <= prior.mean <= 1 and 2 <= prior.strength <= 1000


def test_extracts_host_from_url(spark):
    urls_df = create_local_df(
        spark,
        "url string",
        [("https://WWW.Example.org:80/a?b",), ("not a url",), (None,)],
    )
    assert_rows_equal(
        urls_df.select(extract_host("url")), [("example.org",), (None,), (None,)]
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert_rows_equal(
        evaluate_quality(odd_docs).select(METRIC_COLUMNS),
        [expected_metrics(*row) for row in EDGE_CASE_ROWS],
    )
    filtered_df = keep_good_documents(odd_docs, host=extract_host("source"))
    assert filtered_df.columns == odd_docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "source"),
        [row for row in EDGE_CASE_ROWS if not expected_metrics(*row)[-1]],
    )
    assert keep_good_documents(no_docs).isEmpty()


def test_job_and_reference_sql_reject_same_hosts(spark, tmp_path):
    host_counts = {f"fine{n}": (30 - n, n % 4) for n in range(20)} | {
        "spam": (5, 40),
        "small": (1, 2),
    }
    rows = [
        (0, text, host)
        for host, (n_pass, n_fail) in host_counts.items()
        for text in [random_text(1, 30)] * n_pass + ["buy"] * n_fail
    ]
    documents(spark, rows + EDGE_CASE_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(tmp_path / "documents.parquet" / "*.parquet")
        ).create_view("documents")
        expected = connection.sql(jobs_sql.QUALITY_VERDICTS)
        quality_df = jobs.judge_quality(spark, str(tmp_path))
        assert (
            quality_df.columns == expected.columns
            and quality_df.where("NOT kept AND NOT base_failed").count() == 5
        )
        assert_rows_equal(quality_df, expected.fetchall())


def test_job_evaluates_every_document_without_rejecting_normal_sources(
    spark, corpus_dir
):
    expected = [expected_metrics(*row) for row in read_stored_rows(corpus_dir)]
    assert_rows_equal(
        jobs.judge_quality(spark, corpus_dir).select(*METRIC_COLUMNS, "kept"),
        [(*m, not m[-1]) for m in expected],
    )
