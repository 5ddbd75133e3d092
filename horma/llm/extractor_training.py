"""Train the main text extractor on labeled pages or on an unlabeled corpus.

Many pages have a single `<article>` with no boilerplate inside, which serves as a weak label for
their main text. Each such page is used twice, once as is and once with its semantic tags and hint
attributes stripped, so that the extractor generalizes to pages in the corpus without that markup.
"""

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    size,
    split,
    xxhash64,
)

from horma.llm.boosting import Tree, fit_boosted_trees
from horma.llm.dom import HINT_WORDS, TAGS_BY_KIND, MAIN_CONTENT_ATTRIBUTE, parse_page
from horma.llm.dom_features import NodeTable
from horma.llm.frames import repartition_by_keys
from horma.llm.page_layouts import generate_labeled_pages
from horma.llm.vectors import to_matrix

_BOILERPLATE_WORDS = " ".join(
    words for name, words in HINT_WORDS.items() if name != "content"
)
_BOILERPLATE_TAG_PATTERN = (
    rf"(?i)<[^<>]*(?<![a-z])(?:{'|'.join(_BOILERPLATE_WORDS.split())})(?![a-z])"
)
_LANDMARK_TAG_PATTERN = (
    rf"(?i)(</?)(?:{'|'.join(TAGS_BY_KIND['landmark'].split())})(?=[\s>])"
)
_HINT_ATTRIBUTE_PATTERN = (
    r"""(?i)\s(?:class|id|role|itemprop)\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
)
_ARTICLE_TAG_PATTERN = r"(?i)<article(?=[\s>])"

# A node feature matrix and labels indicating whether each node contains main text.
type Examples = tuple[np.ndarray, np.ndarray]


def fit_extractor(
    labeled_df: DataFrame, max_pages: int = 2000, max_nodes: int = 200_000
) -> list[Tree]:
    """Fit an extractor on up to `max_pages` pages whose `html` labels main content with `data-main`.

    Pages are parsed in full regardless of size. Each node is a training example, and up to
    `max_nodes` are sampled as evenly as possible across pages. Null pages are dropped and identical
    pages are deduplicated. Raises `ValueError` if no page contains text.
    """
    return _fit(_collect_examples(_sample_pages(labeled_df, max_pages), max_nodes))


def fit_corpus_extractor(
    pages_df: DataFrame,
    max_pages: int = 500,
    max_nodes: int = 100_000,
    layouts: int = 2000,
) -> list[Tree]:
    """Sample up to `max_pages` pages and fit on those whose `html` has one boilerplate-free article.

    Pages and nodes are sampled as in `fit_extractor`. `layouts` synthetic pages are added to cover
    cases missing from the sample. If no page qualifies, the result equals `general_extractor`.
    """
    articles_df = _sample_pages(pages_df, max_pages).where(
        _has_plain_article(col("html"))
    )
    labeled_html = regexp_replace(
        "html", _ARTICLE_TAG_PATTERN, f"$0 {MAIN_CONTENT_ATTRIBUTE}"
    )
    augmented_df = articles_df.select(
        explode(array(labeled_html, strip_hints(labeled_html))).alias("html")
    )
    return _fit(
        [
            *_collect_examples(augmented_df, max_nodes),
            *_build_examples(generate_labeled_pages(layouts)),
        ]
    )


@cache
def general_extractor(layouts: int = 2000) -> list[Tree]:
    """Return a site-agnostic extractor trained on `layouts` synthetic pages with common layouts."""
    return _fit(_build_examples(generate_labeled_pages(layouts)))


def strip_hints(html: Column) -> Column:
    """Replace landmark tags with `div` and remove class, id, role and itemprop attributes."""
    return regexp_replace(
        regexp_replace(html, _LANDMARK_TAG_PATTERN, "$1div"),
        _HINT_ATTRIBUTE_PATTERN,
        "",
    )


def _has_plain_article(html: Column) -> Column:
    parts = split(html, r"(?i)</?article(?=[\s>])")
    has_single_article = (size(parts) == 3) & (
        regexp_count(html, lit(_ARTICLE_TAG_PATTERN)) == 1
    )
    return has_single_article & ~concat(lit("<"), get(parts, 1)).rlike(
        _BOILERPLATE_TAG_PATTERN
    )


def _sample_pages(pages_df: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to `max_pages` distinct pages by hash, prefiltering to about twice that many."""
    hash_bucket = pmod(xxhash64("html"), lit(max(pages_df.count(), 1)))
    candidates_df = pages_df.select("html").dropna().where(hash_bucket < 2 * max_pages)
    return candidates_df.distinct().orderBy(hash_bucket, "html").limit(max_pages)


def _collect_examples(labeled_df: DataFrame, max_nodes: int) -> Iterator[Examples]:
    """Collect up to `max_nodes` examples, sampled round-robin across pages in deterministic order."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for html in (html.as_py() for batch in batches for html in batch["html"]):
            for features, labels in _build_examples([html]):
                sample_indices = np.random.default_rng(0).permutation(len(labels))[
                    :max_nodes
                ]
                columns = [
                    np.arange(len(sample_indices)),
                    list(features[sample_indices]),
                    labels[sample_indices],
                ]
                yield pa.record_batch(columns, ["turn", "features", "label"])

    schema = "turn long, features array<float>, label boolean"
    examples_df = repartition_by_keys(labeled_df, "html").mapInArrow(featurize, schema)
    if examples := examples_df.orderBy(examples_df.columns).limit(max_nodes).toArrow():
        yield to_matrix(examples["features"], np.float32), examples["label"].to_numpy()


def _build_examples(html_pages: Iterable[str]) -> Iterator[Examples]:
    if any(pages := [parse_page(html) for html in html_pages]):
        nodes = NodeTable(pages)
        yield nodes.features(), nodes.labels()


def _fit(examples: Iterable[Examples]) -> list[Tree]:
    if not (batches := list(examples)):
        raise ValueError("There is no page with text to learn from.")
    return fit_boosted_trees(*map(np.concatenate, zip(*batches)))
