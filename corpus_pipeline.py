"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus table directory. All
stages but the last preserve their input columns, including arbitrary extra columns; the last
ignores extra columns. Null, empty and duplicate rows are handled as documented by the operators in
`horma.llm`, and empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from horma.llm.frames import read_table
from horma.llm.lines import dedup_lines
from horma.llm.minhash import drop_near_duplicates
from horma.llm.mixing import mix_sources
from horma.llm.packing import pack_pieces
from horma.llm.quality import filter_by_quality
from horma.llm.queries import MAX_PADDING, MIX, WINDOW, document_pieces, quality_model
from horma.llm.shingles import Similarity
from horma.runtime import build_session, scratch_scope
from horma.sources.store import TableStore
from horma.sources.text_files import folder_fingerprint

INPUTS = ("documents", "labels")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a classifier score below 0.5. Null and empty texts score as typical."""
    return filter_by_quality(docs, quality_model(spark, docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, and update `n_chars`.

    Only the last document keeps a shared line. All rows are retained, even if their text ends up
    empty.
    """
    deduped_df = dedup_lines(docs, min_length=20, min_documents=3, with_counts=False)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, min_percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, including null, to weights that cycle through 1, 2 and 3."""
    return mix_sources(docs, MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token pieces of every row, including duplicates, with checksums and positions."""
    packed_df = pack_pieces(document_pieces(docs), WINDOW, MAX_PADDING)
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing after each one.

    Each stage's result is published in `output`; read it with `TableStore(spark, output)[name]`.
    A rerun resumes after the last completed stage, regardless of how the previous run ended. If the
    document or label files have changed, it starts from scratch. Without `output`, the results
    last only for the lifetime of the application.
    """
    store = TableStore(spark, output)
    fingerprints = [
        folder_fingerprint(spark, f"{sf_dir}/{name}.parquet") for name in INPUTS
    ]
    completed = (
        store.notes["finished"] if store.notes.get("input") == fingerprints else []
    )
    docs = read_table(spark, sf_dir, "documents")
    visited = []
    for name, stage in STAGES:
        visited = [*visited, name]
        if visited != completed[: len(visited)]:
            with scratch_scope():
                store.replace(
                    {name: stage(spark, docs, sf_dir)},
                    input=fingerprints,
                    finished=visited,
                )
        docs = store[name]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
