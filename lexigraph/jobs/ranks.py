"""The PageRank job, its standalone stages, and a resumable run that persists every iteration."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators.links.adjacency import node_count
from lexigraph.operators.links.flow import (
    DAMPING,
    ITERATIONS,
    validate_damping,
    validate_iterations,
)
from lexigraph.operators.links.pagerank import init_ranks, page_ranks, pagerank_step
from lexigraph.plans.layout import fixed_layout
from lexigraph.plans.lineage import checkpoint
from lexigraph.sources.folders import (
    VersionedFolders,
    require_disjoint_outputs,
    require_inputs_exist,
    require_new_outputs,
)
from lexigraph.sources.lines import Paths
from lexigraph.sources.link_files import (
    read_adjacency,
    read_rank_state,
    write_rank_state,
)
from lexigraph.sources.ranked_files import with_scan_order, write_ranked

# Each iteration squares Spark's size estimate for the state. Reloading it from storage resets that.
_ITERATIONS_PER_BATCH = 10


def run_pagerank(
    spark: SparkSession,
    adjacency: Paths,
    ranked_folder: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> None:
    """Run PageRank on adjacency files and write ``rank TAB page``, highest rank first."""
    validate_iterations(iterations)
    validate_damping(damping)
    require_new_outputs(spark, ranked_folder)
    ranks = page_ranks(read_adjacency(spark, adjacency), iterations, damping)
    write_ranked(ranks.select("rank", "page"), ranked_folder)


def advance_state(
    spark: SparkSession,
    state: Paths,
    next_folder: str,
    n_nodes: int | None = None,
    damping: float = DAMPING,
    quarantine: str | None = None,
) -> None:
    """Run one iteration on a stored rank state and write the next state.

    ``n_nodes`` is the line count of the original adjacency input and defaults to the number of
    valid lines in the state. Invalid lines go to the ``quarantine`` folder, or fail the job if none
    is given.
    """
    validate_damping(damping)
    require_new_outputs(spark, next_folder, quarantine)
    state_df = _materialize_state(spark, state, quarantine)
    if n_nodes is None:
        n_nodes = node_count(state_df)
    write_rank_state(pagerank_step(state_df, n_nodes, damping), next_folder)


def sort_state(
    spark: SparkSession, state: Paths, ranked_folder: str, quarantine: str | None = None
) -> None:
    """Sort a stored rank state and write it as ``rank TAB page``, without merging duplicates.

    Invalid lines go to the ``quarantine`` folder, or fail the job if none is given.
    """
    require_new_outputs(spark, ranked_folder, quarantine)
    ranks = read_rank_state(spark, state, quarantine).select("rank", "page")
    write_ranked(with_scan_order(ranks), ranked_folder)


def seed_run(
    spark: SparkSession, adjacency: Paths, run_folder: str, damping: float = DAMPING
) -> int:
    """Initialize a resumable run with every line at rank 1, and return the line count N.

    The run folder holds the initial state in ``state-00000`` and the state after k iterations in
    ``state-0000k``. Each is stored with N and the damping factor, and is ignored until complete.
    Every state repeats all links, so its text files are gzipped; all readers here support gzip.
    """
    validate_damping(damping)
    states = _get_state_series(spark, run_folder)
    if states.latest() is not None:
        raise FileExistsError(f"a run already exists in {run_folder}")
    adjacency_df = read_adjacency(spark, adjacency)
    n_nodes = node_count(adjacency_df)
    states.add(
        0,
        _make_state_writer(init_ranks(adjacency_df)),
        n_nodes=n_nodes,
        damping=damping,
    )
    return n_nodes


def resume_run(
    spark: SparkSession,
    run_folder: str,
    iterations: int = ITERATIONS,
    ranked_folder: str | None = None,
) -> None:
    """Run and persist the remaining iterations, using only the contents of the run folder.

    If ``ranked_folder`` is given, also write the final state there as a ranking.
    """
    require_new_outputs(spark, ranked_folder)
    require_disjoint_outputs(spark, run_folder, ranked_folder)
    n_completed, path = get_latest_state(spark, run_folder)
    if n_completed > iterations:
        raise ValueError(
            f"the run is already past iteration {iterations}, at {n_completed}"
        )
    for batch in batched(range(n_completed + 1, iterations + 1), _ITERATIONS_PER_BATCH):
        path = _store_iterations(_get_state_series(spark, run_folder), path, batch)
    if ranked_folder is not None:
        sort_state(spark, path, ranked_folder)


def run_all_stages(
    spark: SparkSession,
    adjacency: Paths,
    run_folder: str,
    ranked_folder: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> None:
    """Initialize a run, persist every iteration and write the final ranking.

    After an interruption, the same call resumes from the last complete state in the run folder.
    """
    validate_iterations(iterations)
    validate_damping(damping)
    require_inputs_exist(
        spark, *([adjacency] if isinstance(adjacency, str) else adjacency)
    )
    require_new_outputs(spark, ranked_folder)
    require_disjoint_outputs(spark, run_folder, ranked_folder)
    states = _get_state_series(spark, run_folder)
    latest = states.latest()
    if latest is None:
        seed_run(spark, adjacency, run_folder, damping)
    elif states.note(latest[1])["damping"] != damping:
        raise ValueError(
            f"the run in {run_folder} was started with another damping factor"
        )
    resume_run(spark, run_folder, iterations, ranked_folder)


def list_stored_states(spark: SparkSession, run_folder: str) -> dict[int, str]:
    """Return the path of each complete state in a run, keyed by iteration number."""
    return _get_state_series(spark, run_folder).complete()


def get_latest_state(spark: SparkSession, run_folder: str) -> tuple[int, str]:
    """Return the iteration number and path of the latest complete state in a run."""
    latest = _get_state_series(spark, run_folder).latest()
    if latest is None:
        raise FileNotFoundError(f"no complete rank state in {run_folder}")
    return latest


def _get_state_series(spark: SparkSession, run_folder: str) -> VersionedFolders:
    return VersionedFolders(spark, run_folder, "state")


def _make_state_writer(state: DataFrame) -> Callable[[str], None]:
    return partial(write_rank_state, state, gzipped=True)


def _store_iterations(states: VersionedFolders, path: str, batch: Sequence[int]) -> str:
    """Run and persist a batch of iterations from the state in ``path``; return the last path.

    The first iteration fixes the set of pages and shuffles their adjacency lists once. Later
    iterations shuffle only rank contributions.
    """
    params = states.note(path)
    state = _materialize_state(states.spark, path)
    n_page_refs = state.agg(F.sum(F.size("links") + 1)).first()[0] or 0
    with fixed_layout(states.spark, n_page_refs) as layout:
        for iteration in batch:
            if iteration == batch[0]:
                state = layout.hold(
                    pagerank_step(state, **params, by_page=True), "page"
                )
            else:
                state = checkpoint(pagerank_step(state, **params, complete=True))
            path = states.add(iteration, _make_state_writer(state), **params)
    return path


def _materialize_state(
    spark: SparkSession, state: Paths, quarantine: str | None = None
) -> DataFrame:
    """Read and checkpoint a rank state for reuse, unless quarantining already materialized it."""
    state_df = read_rank_state(spark, state, quarantine)
    return checkpoint(state_df) if quarantine is None else state_df
