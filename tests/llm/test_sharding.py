import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from instep.llm import jobs
from instep.llm.sharding import assign_shards, write_shards
from instep.operators.skew import HOT_KEY_ROWS_SETTING
from tests.helpers import assert_rows_equal, explain_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_stored_rows

SOURCE_SIZES = {"hot": 1500, "warm": 407, "rare": 23, None: 90}
SKEWED_ROWS = [
    (n, "", source) for n, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def assert_shards_balanced_and_contiguous(assignments, n_shards):
    sizes = [
        sum(row.shard == shard for row in assignments) for shard in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted((row.shard, row.slot) for row in assignments) == [
        (s, n) for s in range(n_shards) for n in range(sizes[s])
    ]


def test_each_shard_and_its_first_half_preserve_source_proportions(spark):
    assignments = assign_shards(documents(spark, SKEWED_ROWS), 7).collect()
    assert_shards_balanced_and_contiguous(assignments, 7)
    for shard in range(7):
        sources = [
            row.source
            for row in sorted(assignments, key=lambda row: row.slot)
            if row.shard == shard
        ]
        for prefix in (sources, sources[: len(sources) // 2]):
            assert all(
                abs(prefix.count(name) - size * len(prefix) / len(SKEWED_ROWS)) < 3
                for name, size in SOURCE_SIZES.items()
            )


def test_assignment_depends_on_seed_but_not_partitioning(spark, configure):
    docs_df = documents(spark, SKEWED_ROWS)
    assignments = assign_shards(docs_df, 4).collect()
    assert len(set(assignments) & set(assign_shards(docs_df, 4, seed=1).collect())) < 20
    configure("spark.sql.shuffle.partitions", 3)
    assert_rows_equal(assign_shards(docs_df.repartition(5), 4), assignments)


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [(n, "", "big" if n % 2 else str(n)) for n in range(1600)]
    singleton_counts = Counter(
        row.shard
        for row in assign_shards(documents(spark, rows), 4).collect()
        if row.source != "big"
    )
    assert min(singleton_counts[shard] for shard in range(4)) > 170


def test_heavily_duplicated_row_is_distributed_across_shards_and_tasks(
    spark, configure
):
    configure(HOT_KEY_ROWS_SETTING, 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = SKEWED_ROWS + [(None, "again", "hot")] * 2000
    assignments = (
        assign_shards(documents(spark, rows), 8)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_shards_balanced_and_contiguous(assignments, 8)
    assert Counter(row[:3] for row in assignments) == Counter(rows)
    duplicates = [row for row in assignments if row.text]
    assert all(
        200 < sum(row.shard == shard for row in duplicates) < 300 for shard in range(8)
    )
    assert max(Counter(row.task for row in duplicates).values()) < 500


def test_assigns_slot_to_every_edge_case_row(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, 20)
    assignments = sharded_df.collect()
    assert_shards_balanced_and_contiguous(assignments, 20)
    assert Counter(row[:3] for row in assignments) == Counter(EDGE_CASE_ROWS)
    assert sorted(sharded_df.columns) == sorted(odd_docs.columns)
    assert "Python" not in explain_plan(sharded_df) and "Arrow" not in explain_plan(
        sharded_df
    )
    assert assign_shards(no_docs, 3).isEmpty()


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(documents(spark, SKEWED_ROWS), str(tmp_path / "out"), 2)
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(1010))


def test_job_reports_shard_size_and_checksum_for_every_document(spark, corpus_dir):
    assignments = jobs.shard_documents(spark, corpus_dir).collect()
    assert_shards_balanced_and_contiguous(assignments, 16)
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text, _ in read_stored_rows(corpus_dir)
    }
    assert {row[:4] for row in assignments} == {
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in texts.items()
    }
