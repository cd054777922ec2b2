"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

``dom`` parses pages into trees of blocks and ``features`` computes per-node features. ``examples`` and ``layouts``
supply labelled pages, on which ``boosting`` trains the model. ``extractor`` scores the nodes of all pages in
Spark tasks and selects the highest-scoring set of nodes that is consistent with the tree structure.
"""

from instep.llm.extraction.examples import marked_up_examples, sample_pages
from instep.llm.extraction.extractor import extract_main_text, fit_extractor
from instep.llm.extraction.layouts import generated_examples

__all__ = [
    "extract_main_text",
    "fit_extractor",
    "generated_examples",
    "marked_up_examples",
    "sample_pages",
]
