"""Run a ready-made corpus query over a data folder, and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from gatelens.llm import queries
from gatelens.session import local_settings, open_session

QUERIES = (
    queries.quality_grades,
    queries.identified_languages,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.mixed_sources,
    queries.url_verdicts,
    queries.training_conversations,
    queries.nearest_neighbours,
    queries.whitened_embeddings,
    queries.aligned_tokens,
    queries.training_sequences,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m gatelens.llm", description=__doc__)
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with settings that suit it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = open_session(settings=local_settings() if args.local else None)
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
