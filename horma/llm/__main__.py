"""Command-line entry point: `python -m horma.llm QUERY INPUT_FOLDER RESULT_FOLDER`."""

import argparse
from collections.abc import Sequence

from horma.llm import queries
from horma.runtime import build_session

QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_scores,
    queries.credential_spans,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.embedding_duplicate_groups,
    queries.embedding_neighbors,
    queries.benchmark_overlap,
    queries.top_collocations,
    queries.token_alignments,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="horma.llm", description="Apply one corpus operator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(query.__name__, help=summary)
        subparser.add_argument("input", help="the folder of corpus tables")
        subparser.add_argument("result", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.input).write.parquet(args.result)


if __name__ == "__main__":
    main()
