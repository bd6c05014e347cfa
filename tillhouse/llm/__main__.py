"""Run a predefined corpus query: ``python -m tillhouse.llm QUERY DATA_DIR OUTPUT``."""

import argparse

from tillhouse.llm import queries

QUERIES = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.document_languages,
    queries.perplexity_scores,
    queries.document_licences,
    queries.near_duplicate_groups,
    queries.texts_without_repeats,
    queries.benchmark_leaks,
    queries.similar_documents,
    queries.source_mixture,
)


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Run a corpus query and store its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="folder with documents, labels and benchmark as NAME.parquet",
        )
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    queries.write_result(args.query, args.data_dir, args.output)


if __name__ == "__main__":
    main()
