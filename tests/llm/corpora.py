"""Small test corpora. All text, names and numbers are synthetic."""

import re
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from instep.session import create_local_df

SCHEMA = "doc_id long, text string, source string"

# Output and intermediate column names used by the operators, plus two names that require quoting.
CONFLICTING_COLUMN_NAMES = """
    row identity host kept measures edits mention kind fingerprint leader size member place epoch block weight
    shard slot fraction sketch encoding bytes start key n_tokens __bucket __part a.b x`y
""".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r", None),
    (4, "Word", "b"),
    (5, "two  WORDS", "b"),
    (6, random_text(6, 80), "a"),
    (6, random_text(6, 80), "a"),
    (6, random_text(60, 50), "b"),
    (7, random_text(6, 80), None),
    (None, random_text(8, 70), "b"),
    (None, None, None),
    (-9, "😀 日本語 \x00 e\u0301\u00a0İ ▁ " + random_text(9, 40), "é"),
    (2**62, random_text(10, 60_000), "a"),
    (11, "na " * 5000, "B"),
]


def documents(spark, rows):
    return create_local_df(spark, SCHEMA, rows)


def documents_from_texts(spark, texts):
    return documents(spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)])


def with_conflicting_columns(df):
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def read_stored_rows(folder, table="documents", columns=("doc_id", "text", "source")):
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
