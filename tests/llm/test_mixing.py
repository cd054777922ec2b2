import math
from collections import Counter
from fractions import Fraction
from itertools import batched, cycle

import numpy as np
import pytest

from instep.llm import jobs
from instep.llm.mixing import find_golden_stride, mix_sources, schedule_blocks
from instep.session import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_stored_rows,
    words,
)

ROWS = [
    (n, random_text(n, 5 + n % 40), source)
    for n, source in enumerate(["hot"] * 200 + ["b"] * 60 + ["c", None] * 20)
]


def make_weights_df(spark, **weights):
    return create_local_df(spark, "source string, weight double", list(weights.items()))


def expected_targets(sizes):
    """Cap each source's token target at twice its size, redistributing the excess until none exceeds its cap."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while over_cap := [
        source
        for source in weights
        if budget * weights[source] / sum(weights.values()) > 2 * sizes[source]
    ]:
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_standard_mixture(usage_df, rows):
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = expected_targets(sizes)
    usage_rows = usage_df.collect()
    assert Counter(row[:3] for row in usage_rows) == Counter(
        (n, len(words(text)), sizes[source]) for n, text, source in rows
    )
    for row in usage_rows:
        assert (
            row.target == pytest.approx(float(targets[row.source]))
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_tokens[row.source] += row.taken
    assert all(0 <= targets[source] - sampled_tokens[source] <= 1 for source in sizes)


@pytest.mark.parametrize("slots", [0, 1, 2, 3, 210, 30030, 2**40, 10**15])
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(find_golden_stride(slots), slots) == 1


def test_every_schedule_prefix_approximates_source_weights(spark):
    block_counts = {"a": 12_000, "b": 5000, "c": 2990, "d": 10, "e": 0}
    schedule = sorted(
        schedule_blocks(
            create_local_df(
                spark, "source string, blocks long", list(block_counts.items())
            )
        ).collect()
    )
    assert [row.slot for row in schedule] == list(range(20_000))
    for source, count in block_counts.items():
        assert [row.block for row in schedule if row.source == source] == list(
            range(count)
        )
        cumulative_counts = np.cumsum([row.source == source for row in schedule])
        assert (
            np.abs(cumulative_counts - np.arange(1, 20_001) * count / 20_000).max() < 5
        )


def test_blocks_are_full_and_tokens_do_not_repeat_within_epoch(
    spark, configure, slicing
):
    docs_df = documents(spark, ROWS)
    mixture = mix_sources(
        docs_df,
        make_weights_df(spark, hot=1, b=1, c=9, gone=5),
        0.8,
        2.5,
        block_size=64,
    )
    segments = sorted(mixture.blocks().collect())
    block_sizes = Counter()
    for segment in segments:
        assert segment.offset == block_sizes[segment.slot]
        block_sizes[segment.slot] += segment.length
    assert (
        list(block_sizes) == list(range(len(block_sizes)))
        and sum(size != 64 for size in block_sizes.values()) <= 3
    )

    tokens = Counter(
        (s.source, s.doc_id, s.epoch, s.first_token + n)
        for s in segments
        for n in range(s.length)
    )
    source_counts = Counter(token[0] for token in tokens)
    assert (
        set(tokens.values()) == {1}
        and source_counts["hot"] == source_counts["b"]
        and not source_counts[None]
    )
    assert source_counts["c"] == int(
        2.5 * sum(len(words(text)) for _, text, source in ROWS if source == "c")
    )

    configure("spark.sql.shuffle.partitions", 3)
    assert_rows_equal(
        mix_sources(
            docs_df.repartition(5),
            make_weights_df(spark, hot=1, b=1, c=9),
            0.8,
            2.5,
            64,
        ).blocks(),
        segments,
    )


def test_returns_whole_documents_in_block_order(spark):
    mixture = mix_sources(
        documents(spark, ROWS),
        make_weights_df(spark, hot=1, b=2),
        0.7,
        2,
        block_size=64,
    )
    sampled_tokens = Counter()
    for segment in sorted(mixture.blocks().collect()):
        sampled_tokens[segment.doc_id, segment.epoch] += segment.length
    expected = [
        ROWS[doc_id]
        for (doc_id, _), count in sampled_tokens.items()
        if 2 * count >= len(words(ROWS[doc_id][1]))
    ]
    assert mixture.documents().collect() == expected


def test_duplicate_rows_are_distributed_throughout_output(spark, slicing):
    rows = [(n, "some words", "a") for n in range(400)] + [
        (None, "once more", "a")
    ] * 200
    mixed = (
        mix_sources(documents(spark, rows), make_weights_df(spark, a=1))
        .documents()
        .collect()
    )
    assert Counter(map(tuple, mixed)) == Counter(rows)
    assert all(
        30 < sum(row.doc_id is None for row in quarter) < 70
        for quarter in batched(mixed, 150)
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    mixture = jobs.standard_mixture(odd_docs)
    assert_standard_mixture(mixture.usage(), EDGE_CASE_ROWS)
    assert mixture.documents().columns == odd_docs.columns
    assert_standard_mixture(
        jobs.standard_mixture(odd_docs.limit(3)).usage(), EDGE_CASE_ROWS[:3]
    )
    assert jobs.standard_mixture(no_docs).usage().isEmpty()


def test_job_meets_every_token_target(spark, corpus_dir):
    assert_standard_mixture(
        jobs.mix_documents(spark, corpus_dir), read_stored_rows(corpus_dir)
    )
