from collections import Counter
from functools import reduce
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from instep.llm import jobs
from instep.llm.rows import identity
from instep.llm.simhash import drop_near_duplicates, near_duplicate_groups
from instep.llm.simhash.bit_planes import (
    find_lanes_within_radius,
    find_spanning_edges,
    to_bit_planes,
)
from instep.llm.simhash.components import connected_components
from instep.llm.simhash.groups import group_fingerprints
from instep.llm.simhash.links import iter_small_buckets
from instep.scratch import loop_storage
from instep.session import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, read_stored_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    votes = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def expected_groups(fingerprints, radius):
    """Return the smallest index in each fingerprint's connected component, by brute-force pairwise comparison."""
    groups = {}
    for root in range(len(fingerprints)):
        frontier = [] if root in groups else [root]
        while frontier:
            groups |= dict.fromkeys(frontier, root)
            unvisited = (n for n, value in enumerate(fingerprints) if n not in groups)
            frontier = [
                n
                for n in unvisited
                if any(
                    hamming_distance(fingerprints[n], fingerprints[m]) <= radius
                    for m in frontier
                )
            ]
    return [groups[position] for position in range(len(fingerprints))]


def make_clustered_fingerprints(count, seed=0):
    """Generate distinct fingerprints, about half clustered around one centre and the rest forming chains."""
    rng = Random(seed)
    values = [rng.getrandbits(64)]
    while len(set(values)) < count:
        base = rng.choice([values[0], values[0], values[-1], rng.getrandbits(64)])
        values.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return [to_signed_int64(value) for value in dict.fromkeys(values)]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 33])
def test_find_lanes_within_radius_matches_brute_force(radius):
    values = make_clustered_fingerprints(128)
    probes = np.repeat(values, 2)
    blocks = np.tile([0, 1], len(values))
    all_lanes = np.full(len(probes), 2**64 - 1, np.uint64)
    match_masks = find_lanes_within_radius(
        to_bit_planes(np.array(values)), probes, blocks, all_lanes, radius
    )
    assert match_masks.tolist() == [
        sum(
            1 << lane
            for lane in range(64)
            if hamming_distance(probe, values[64 * block + lane]) <= radius
        )
        for probe, block in zip(probes.tolist(), blocks.tolist())
    ]


def test_dense_bucket_yields_one_edge_per_non_root_member():
    sources, targets = find_spanning_edges(
        np.repeat([1, 2], [1024, 3]), np.array([*range(1024), -1, -2, 1 << 40]), 3
    )
    assert list(zip(sources, targets)) == [
        *((value, 0) for value in range(1, 1024)),
        (-2, -1),
    ]


@pytest.mark.parametrize(
    ("radius", "bucket_size"), [(3, 2048), (3, 120), (0, 5), (6, 2048)]
)
def test_group_fingerprints_matches_brute_force(spark, radius, bucket_size):
    values = make_clustered_fingerprints(500) * 2
    df = create_local_df(
        spark, "doc_id long, fingerprint long", list(enumerate(values))
    )
    groups = group_fingerprints(
        df.select(identity(df), "fingerprint"), radius, bucket_size
    )
    assert_rows_equal(
        groups.select("identity.doc_id", "leader.doc_id"),
        enumerate(expected_groups(values, radius)),
    )


def test_buckets_do_not_exceed_max_size(spark):
    with loop_storage(spark) as store:
        members = reduce(
            DataFrame.union,
            iter_small_buckets(spark.range(64).toDF("fingerprint"), 1, 16, store),
        )
        assert members.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 16


def test_connected_components_handles_long_chains_and_hubs(spark, slicing):
    chain = Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (50, 50),
        (61, 60),
        (60, 61),
    ]
    with loop_storage(spark) as store:
        roots = connected_components(
            create_local_df(spark, "one long, other long", edges), store
        )
        assert_rows_equal(
            roots,
            [
                *((n, 0) for n in range(1, 40)),
                *((n, 100) for n in [*range(101, 300), 999]),
                (61, 60),
            ],
        )


def test_near_duplicate_groups_handles_edge_cases(odd_docs, no_docs):
    components = [1, 1, 1, 4, 5, 6, 6, 6, 6, None, 1, -9, 2**62, 11]
    fingerprints = [
        to_signed_int64(expected_fingerprint(text)) for _, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        near_duplicate_groups(odd_docs),
        zip([row[0] for row in EDGE_CASE_ROWS], fingerprints, components),
    )
    assert near_duplicate_groups(no_docs).isEmpty()


def test_drop_near_duplicates_keeps_one_full_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(
        EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 7, 9, 11, 12, 13)
    )


def test_near_duplicates_job_matches_brute_force(spark, corpus_dir):
    rows = sorted(read_stored_rows(corpus_dir))
    fingerprints = [expected_fingerprint(text) for _, text, _ in rows]
    groups = expected_groups(fingerprints, 3)
    expected = [
        (row[0], f"{value:016x}", rows[root][0])
        for row, value, root in zip(rows, fingerprints, groups)
    ]
    assert_rows_equal(jobs.find_near_duplicates(spark, corpus_dir), expected)
