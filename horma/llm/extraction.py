"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log odds that each node contains main text. Independent predictions can be
inconsistent, for example when a long paragraph in a rejected sidebar looks like prose. Each page is
therefore decoded jointly, giving the most likely selection in which every selected node has a
selected parent.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from horma.llm.boosting import Tree, predict_log_odds
from horma.llm.dom import Node, parse_page
from horma.llm.dom_features import NodeTable

_PAGE_BATCH_SIZE = 128


def extract_main_text(pages_df: DataFrame, extractor: list[Tree]) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from the full `html`.

    Character references are decoded, whitespace and line breaks within a block collapse to one
    space, and blocks are joined with blank lines in document order. Malformed markup is parsed on a
    best-effort basis. Pages that are null, empty or have no main text produce an empty string. Rows
    are processed independently without a shuffle, so duplicates are preserved and empty input
    produces empty output.
    """

    @arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            iter_main_texts((html.as_py() or "" for html in batch), extractor),
            pa.string(),
        )

    return pages_df.withColumn("text", extract_text_udf("html"))


def iter_main_texts(html_pages: Iterable[str], extractor: list[Tree]) -> Iterator[str]:
    for pages in batched(map(parse_page, html_pages), _PAGE_BATCH_SIZE):
        log_odds = iter(
            predict_log_odds(extractor, NodeTable(pages).features()).tolist()
            if any(pages)
            else []
        )
        for nodes in pages:
            selected = decode(nodes, list(islice(log_odds, len(nodes))))
            yield "\n\n".join(
                node.text
                for node, is_selected in zip(nodes, selected)
                if is_selected and node.text
            )


def decode(nodes: list[Node], log_odds: list[float]) -> list[bool]:
    """Return the node selection mask that maximizes total log odds under the tree constraints.

    A selected node requires a selected parent, and a selected element requires a selected child.
    Scores are computed bottom-up: each node scores its own log odds plus the scores of its best
    child and of every other child with a positive score.
    """
    scores = list(log_odds)
    best_child = [0] * len(nodes)
    for index in reversed(range(len(nodes))):
        if best_child[index]:
            scores[index] += min(0.0, scores[best_child[index]])
        if index:
            parent = nodes[index].parent
            scores[parent] += max(0.0, scores[index])
            if not best_child[parent] or scores[index] >= scores[best_child[parent]]:
                best_child[parent] = index

    selected = [score > 0 for score in scores[:1]]
    for index, node in enumerate(nodes[1:], 1):
        selected.append(
            selected[node.parent]
            and (scores[index] > 0 or best_child[node.parent] == index)
        )
    return selected
