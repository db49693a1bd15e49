"""Command-line entry point. Run ``python -m termloom JOB ...`` or pass this file to ``spark-submit``."""

import argparse
from collections.abc import Sequence

from termloom.clustering.kmeans import MAX_PASSES
from termloom.functions.distances import METRICS
from termloom.functions.weights import SCHEMES
from termloom.jobs.clustering import cluster_folder
from termloom.jobs.index import create_index, refresh_index, search_index
from termloom.jobs.ingest import (
    detect_changes,
    ingest_corpus,
    ingest_metadata,
    ingest_reviews,
    list_corpus,
)
from termloom.jobs.ranking import rank_products
from termloom.jobs.search import search_folder
from termloom.jobs.tables import run_query
from termloom.settings import create_session_builder


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match the job's parameter names."""
    parser = argparse.ArgumentParser(
        prog="termloom", description="Rank, search and cluster on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_subcommand(name: str, job, *path_args: str) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if "folder" in path_args:
            subparser.add_argument(
                "--manifest",
                help="table of file_path and n_bytes that replaces listing the folder",
            )
        return subparser

    rank = add_subcommand(
        "rank", rank_products, "review_files", "metadata_files", "output"
    )
    rank.add_argument("-n", type=int, default=10, help="length of the report")
    rank.add_argument(
        "--quarantine", help="set bad lines aside in this table instead of failing"
    )

    for search in (
        add_subcommand(
            "search", search_folder, "query_file", "stop_list", "folder", "output"
        ),
        add_subcommand("search-index", search_index, "query_file", "store", "output"),
    ):
        search.add_argument("-n", type=int, default=10, help="length of the report")
        search.add_argument(
            "--scheme", choices=SCHEMES, default="tfidf", help="term weighting"
        )
        search.add_argument(
            "--normalize",
            action="store_true",
            help="clean keywords like document words",
        )

    cluster = add_subcommand("cluster", cluster_folder, "stop_list", "folder", "output")
    cluster.add_argument(
        "--ks", type=int, nargs="+", default=range(2, 9), help="numbers of clusters"
    )
    cluster.add_argument(
        "--metrics", choices=METRICS, nargs="+", default=METRICS, help="distances"
    )
    cluster.add_argument(
        "--scheme", choices=SCHEMES, default="tfidf", help="term weighting"
    )
    cluster.add_argument(
        "--max-passes", type=int, default=MAX_PASSES, help="most passes of a run"
    )

    add_subcommand("ingest-reviews", ingest_reviews, "files", "table", "quarantine")
    add_subcommand("ingest-metadata", ingest_metadata, "files", "table", "quarantine")
    add_subcommand("ingest-corpus", ingest_corpus, "folder", "table")
    add_subcommand("list-corpus", list_corpus, "folder", "output")
    add_subcommand(
        "detect-changes", detect_changes, "folder", "earlier", "changes", "output"
    )

    add_subcommand("create-index", create_index, "table", "stop_list", "store")
    refresh = add_subcommand("refresh-index", refresh_index, "changes", "store")
    refresh.add_argument(
        "--compact",
        action="store_true",
        help="rewrite the index without outdated postings",
    )

    add_subcommand("query", run_query, "name", "tables", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the active Spark session, creating a session if needed."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    job = args.pop("job")
    job(create_session_builder(f"termloom {command}").getOrCreate(), **args)


if __name__ == "__main__":
    main()
