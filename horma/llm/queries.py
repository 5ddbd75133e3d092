"""Corpus operators with their production settings, applied to a folder of corpus tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`embeddings` (vec_id, embedding, label), `pages` (page_id, url, html) and `benchmark` (item_id,
text), each stored as `<name>.parquet`. Where an operator returns long texts or id lists, the query
returns their hash instead. `tokenizer_dir` defaults to $TOKENIZER_DIR.
"""

import os
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from horma.llm.alignment import align_tokens
from horma.llm.collisions import SimilarityConfig, embedding_duplicates
from horma.llm.collocations import get_top_collocations, score_collocations
from horma.llm.credentials import find_credentials
from horma.llm.decontamination import build_benchmark_ngrams, find_contamination
from horma.llm.extraction import extract_main_text
from horma.llm.extractor_training import fit_corpus_extractor
from horma.llm.fragments import TokenizerPair
from horma.llm.frames import read_table
from horma.llm.language import fit_languages, identify_languages
from horma.llm.lines import dedup_lines
from horma.llm.minhash import near_duplicates
from horma.llm.mixing import MixConfig, plan_mix
from horma.llm.neighbors import SearchConfig, nearest_neighbors
from horma.llm.packing import pack_checksums
from horma.llm.phrases import MiningConfig, frequent_phrases
from horma.llm.quality import QualityModel, fit_quality, score_quality
from horma.llm.shingles import Similarity
from horma.llm.token_links import summarize_links
from horma.llm.tokens import token_pieces

MIX = MixConfig(weights=(1, 2, 3), budget=1.0, max_repeats=3)
WINDOW = 1024
MAX_PADDING = 0.01
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
OTHER_TOKENIZER = "piece_bpe_32k.model"


def embedding_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches and duplicate group within its label, at cosine >= 0.93."""
    return embedding_duplicates(
        read_table(spark, folder, "embeddings"), SimilarityConfig(min_cosine=0.93)
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in packed 1,024-token sequences and the CRC-32 of its ids."""
    docs = read_table(spark, folder, "documents")
    tokenize = partial(document_pieces, tokenizer_dir=tokenizer_dir)
    packed = pack_checksums(docs, tokenize, WINDOW, MAX_PADDING)
    return packed.withColumnRenamed("ids", "ids_crc32")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(read_table(spark, folder, "documents"), MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbors(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), SearchConfig(k=20)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, quality_model(spark, docs, folder)).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text with a tree model trained on the pages' own markup."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, fit_corpus_extractor(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 80%."""
    return near_duplicates(
        read_table(spark, folder, "documents"), Similarity(shingle_words=2)
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and its remaining text's SHA-256."""
    docs = read_table(spark, folder, "documents")
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    deduplicated = dedup_lines(docs, min_length=20, min_documents=3)
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training.

    `score` is the margin over the second-best language. `language` is "und" if it is too small.
    """
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    labels = docs.where(~held_out).select("doc_id", col("lang").alias("label"))
    return identify_languages(docs, fit_languages(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        col("margin").alias("score"),
        "language",
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a hash of conclusive ones."""

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda finding: finding.kind == kind)).cast(
            "long"
        )

    conclusive = F.filter("findings", lambda finding: finding.conclusive)
    return find_credentials(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            count_findings(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(format_spans(conclusive), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def token_alignments(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarize each document's byte-level to SentencePiece alignment and its corpus support."""
    pair = TokenizerPair(
        *(_tokenizer_path(name, tokenizer_dir) for name in (TOKENIZER, OTHER_TOKENIZER))
    )
    return summarize_links(align_tokens(read_table(spark, folder, "documents"), pair))


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations seen at least ten times."""
    docs = read_table(spark, folder, "documents")
    phrases = frequent_phrases(docs, MiningConfig(max_words=3, min_count=10))
    return get_top_collocations(
        score_collocations(phrases, subsumed_percent=50), top=2000
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    ngrams = build_benchmark_ngrams(read_table(spark, folder, "benchmark"), words=10)
    n_matched = aggregate("passages.words", lit(0).cast("long"), lambda acc, x: acc + x)
    return find_contamination(read_table(spark, folder, "documents"), ngrams).select(
        "doc_id",
        "n_words",
        n_matched.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_matched > 0).alias("contaminated"),
    )


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    """Fit a model on the folder's quality labels, excluding the held-out third."""
    labels = read_table(spark, folder, "labels").where(~_in_fold(1, of=3))
    return fit_quality(docs, labels.select("doc_id", col("quality").alias("label")))


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with byte-level BPE and split them into pieces that fit a sequence."""
    return token_pieces(docs, _tokenizer_path(TOKENIZER, tokenizer_dir), WINDOW, END_ID)


def _tokenizer_path(filename: str, folder: str | None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership. A document with a null id is in no fold, nor is it used in training."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
