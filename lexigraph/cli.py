"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on invalid arguments."""

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from lexigraph.jobs import ranks, words
from lexigraph.operators.links.flow import DAMPING, ITERATIONS
from lexigraph.queries.catalog import discover_queries
from lexigraph.session import build_session
from lexigraph.sources.folders import require_new_outputs


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(parse_arguments(argv))
    name = options.pop("command")
    job = options.pop("job")
    try:
        job(
            SparkSession.getActiveSession() or build_session(f"lexigraph {name}"),
            **options,
        )
    except (OSError, ValueError, RuntimeError, PySparkException, Py4JError) as error:
        print(f"lexigraph {name}: {error}", file=sys.stderr)
        return 1
    return 0


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse the command line into ``command``, its ``job`` and the job's keyword arguments."""
    parser = ArgumentParser(
        prog="lexigraph", description="Shared words and PageRank on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, summary, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser.parse_args(argv)


def _write_query(
    spark: SparkSession, query: str, tables: str, result_folder: str
) -> None:
    require_new_outputs(spark, result_folder)
    discover_queries()[query](spark, tables).write.parquet(result_folder)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _parse_fraction(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise ArgumentTypeError(f"{text!r} is not between 0 and 1")
    return float(text)


_ARGUMENTS: dict[str, dict] = {
    "left": {"help": "text file or folder of the first corpus"},
    "right": {"help": "text file or folder of the second corpus"},
    "counts": {"nargs": "+", "help": "files or folders of 'word TAB count' lines"},
    "adjacency": {"help": "file or folder of 'page TAB link TAB link' lines"},
    "state": {"help": "file or folder of 'page TAB rank TAB link' lines"},
    "counts_folder": {"help": "new folder for the counts"},
    "ranked_folder": {"help": "new folder for the ranking"},
    "next_folder": {"help": "new folder for the next state"},
    "run_folder": {"help": "folder that holds the state after every iteration"},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "query",
        "help": "%(choices)s",
    },
    "tables": {"help": "folder of the Parquet tables"},
    "result_folder": {"help": "new folder for the result, as Parquet"},
    "--ranked-folder": {"help": "new folder for the ranking of the last state"},
    "--stop-list": {"help": "text file of words to leave out, one per line"},
    "--quarantine": {
        "help": "new folder for invalid lines; without it, such a line fails the job"
    },
    "--iterations": {
        "type": _parse_positive_int,
        "default": ITERATIONS,
        "help": "default: %(default)s",
    },
    "--damping": {
        "type": _parse_fraction,
        "default": DAMPING,
        "help": "default: %(default)s",
    },
    "--n-nodes": {
        "type": _parse_positive_int,
        "help": "N of the formula; default: the state's valid lines",
    },
}

_COMMANDS: dict[str, tuple[Callable[..., object], str, list[str]]] = {
    "common-words": (
        words.run_common_words,
        "count the words that two corpora share, and rank them",
        ["left", "right", "counts_folder", "ranked_folder", "--stop-list"],
    ),
    "count-words": (
        words.count_common_words,
        "count the words that two corpora share",
        ["left", "right", "counts_folder", "--stop-list"],
    ),
    "sort-counts": (
        words.sort_counts,
        "turn count files into one ranking",
        ["counts", "ranked_folder", "--quarantine"],
    ),
    "pagerank": (
        ranks.run_pagerank,
        "rank the pages of a link graph",
        ["adjacency", "ranked_folder", "--iterations", "--damping"],
    ),
    "seed": (
        ranks.seed_run,
        "start a stored PageRank run, with every page at rank 1",
        ["adjacency", "run_folder", "--damping"],
    ),
    "resume": (
        ranks.resume_run,
        "carry a stored run on from its last complete iteration",
        ["run_folder", "--iterations", "--ranked-folder"],
    ),
    "all-stages": (
        ranks.run_all_stages,
        "seed or carry on a stored PageRank run, and write its ranking",
        ["adjacency", "run_folder", "ranked_folder", "--iterations", "--damping"],
    ),
    "step": (
        ranks.advance_state,
        "run one iteration on a rank state",
        ["state", "next_folder", "--n-nodes", "--damping", "--quarantine"],
    ),
    "sort-state": (
        ranks.sort_state,
        "turn a rank state into a ranking",
        ["state", "ranked_folder", "--quarantine"],
    ),
    "query": (
        _write_query,
        "run a named analysis over a folder of tables",
        ["query", "tables", "result_folder"],
    ),
}
