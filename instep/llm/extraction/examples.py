"""Build training examples from crawled pages, using their ``<article>`` markup as labels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from instep.llm.batches import iter_chunks
from instep.llm.extraction.dom import DomForest
from instep.llm.extraction.features import BOILERPLATE_FLAGS
from instep.llm.running import draw
from instep.llm.text import null_to_empty


def sample_pages(pages_df: DataFrame, max_pages: int, seed: int = 0) -> DataFrame:
    """Sample up to ``max_pages`` rows by hashing ``html``. A pre-filter limits the sort to about twice that many."""
    sample_key = draw(seed, "html")
    return (
        pages_df.where(sample_key < 2 * max_pages / max(pages_df.count(), 1))
        .orderBy(sample_key)
        .limit(max_pages)
    )


def marked_up_examples(
    pages_df: DataFrame, max_pages: int = 500, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_pages`` pages and return ``html`` and ``main_text`` for those with exactly one ``<article>``.

    The main text is the text of that element, excluding forms and nodes flagged as boilerplate.
    """

    def label_pages(html_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(html_batches):
            forest = DomForest.parse(chunk.to_pylist())
            is_article = forest.has("article")
            is_main = is_article[
                forest.nearest(is_article | forest.has("form", *BOILERPLATE_FLAGS))
            ]
            is_ambiguous = np.asarray(
                forest.subtree_sums(is_article)[forest.roots] != 1
            )
            yield pa.array(forest.page_texts(is_main), pa.string(), mask=is_ambiguous)

    sample_df = sample_pages(
        pages_df.select(null_to_empty(make_valid_utf8("html")).alias("html")),
        max_pages,
        seed,
    )
    return sample_df.withColumn(
        "main_text", arrow_udf(label_pages, "string")("html")
    ).where("main_text != ''")
