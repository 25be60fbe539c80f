"""Naive pure-Python reference implementations used to verify the Spark results."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

AdjacencyLists = dict[str, list[str]]


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_table_lines(folder: str, name: str) -> list[str | None]:
    return [row["line"] for row in table(folder, name)]


def words(text: str | None, stop_words: Iterable[str | None] = ()) -> list[str]:
    return [
        word
        for word in re.findall(r"[^ \t\n\r\f]+", text or "")
        if word not in stop_words
    ]


def split_lines(lines: Iterable[str | None]) -> list[list[str]]:
    return [
        fields for line in lines if (fields := re.findall(r"[^\t-\r ]+", line or ""))
    ]


def build_adjacency_lists(lines: Iterable[str | None]) -> AdjacencyLists:
    """Map every page named on any line to its lexicographically greatest adjacency list."""
    rows = split_lines(lines)
    graph = {name: [] for fields in rows for name in fields}
    for page, *links in rows:
        graph[page] = max(graph[page], links)
    return graph


def generate_adjacency_lines(seed: int, n_pages: int, most_links: int) -> list[str]:
    """Generate a sparse graph with duplicate pages, duplicate links, self-links and dead ends."""
    rng = random.Random(seed)
    names = [f"s{i % 7}/{i}" for i in range(n_pages)]
    lines = [[rng.choice(names)] for _ in range(n_pages // 10)] + [
        [name] for name in names[5:]
    ]
    return [
        "\t".join(line + rng.choices(names, k=rng.randint(0, most_links)))
        for line in lines
    ]


def pagerank(
    lines: list[str | None], iterations: int = 10, damping: float = 0.85
) -> dict:
    rows = split_lines(lines)
    graph = build_adjacency_lists(lines)
    sources = [(1.0, fields[1:]) for fields in rows]
    for _ in range(iterations):
        contributions = Counter()
        for rank, links in sources:
            for link in links:
                contributions[link] += rank / len(links)
        ranks = {
            page: (1 - damping) / len(rows) + damping * contributions[page]
            for page in graph
        }
        sources = [(ranks[page], links) for page, links in graph.items()]
    return ranks


def compute_expected_visits(
    graph: AdjacencyLists, damping: float = 0.85
) -> pd.DataFrame:
    """Solve exactly for a damped random walk's expected visits, by start (row) and page (column)."""
    index = {page: i for i, page in enumerate(graph)}
    transition = np.zeros((len(index), len(index)))
    for page, links in graph.items():
        for link in links:
            transition[index[page], index[link]] += damping / len(links)
    return pd.DataFrame(
        np.linalg.inv(np.eye(len(index)) - transition), list(index), list(index)
    )


def compute_hop_distances(
    graph: AdjacencyLists, source: str, limit: float = float("inf")
) -> dict[str, int]:
    hops, queue = {source: 0}, [source]
    for page in queue:
        for link in graph[page] if hops[page] < limit else ():
            if link not in hops:
                hops[link] = hops[page] + 1
                queue.append(link)
    return hops


def reverse_graph(graph: AdjacencyLists) -> AdjacencyLists:
    predecessors = defaultdict(list)
    for page, links in graph.items():
        for link in links:
            predecessors[link].append(page)
    return {page: predecessors[page] for page in graph}


def find_components(graph: AdjacencyLists) -> dict:
    predecessors = reverse_graph(graph)
    undirected = {page: links + predecessors[page] for page, links in graph.items()}
    components = {}
    for page in sorted(graph):
        if page not in components:
            members = compute_hop_distances(undirected, page)
            components.update(dict.fromkeys(members, (page, len(members))))
    return components


def distances(graph: AdjacencyLists, sources: Iterable[str]) -> dict:
    hops_by_source = {
        source: compute_hop_distances(graph, source)
        for source in sources
        if source in graph
    }
    return {
        page: min(
            (
                (hops[page], source)
                for source, hops in hops_by_source.items()
                if page in hops
            ),
            default=(None, None),
        )
        for page in graph
    }


def traps(graph: AdjacencyLists) -> dict:
    reachable = {page: frozenset(compute_hop_distances(graph, page)) for page in graph}
    trap_by_page = {}
    for pages in set(reachable.values()):
        if all(graph[page] and reachable[page] == pages for page in pages):
            n_inbound = sum(
                link in pages for page in graph.keys() - pages for link in graph[page]
            )
            trap_by_page.update(
                dict.fromkeys(pages, (min(pages), len(pages), n_inbound))
            )
    return trap_by_page


def decompose_bow_tie(graph: AdjacencyLists) -> dict:
    reachable = {page: compute_hop_distances(graph, page) for page in graph}
    components = find_components(graph)
    scc_ids = {
        page: min(other for other in reachable[page] if page in reachable[other])
        for page in graph
    }
    sizes = Counter(scc_ids.values())
    core = min(sizes, key=lambda scc_id: (-sizes[scc_id], scc_id), default=None)

    def classify_region(page: str) -> str:
        if core in reachable[page]:
            return "core" if page in reachable[core] else "in"
        if page in reachable[core]:
            return "out"
        return "fringe" if components[page] == components[core] else "apart"

    return {
        page: (scc_id, sizes[scc_id], classify_region(page))
        for page, scc_id in scc_ids.items()
    }


def prune_dead_ends(graph: AdjacencyLists) -> dict:
    removed, iteration = {}, 1
    while dead_ends := [
        p for p in graph if p not in removed and removed.keys() >= set(graph[p])
    ]:
        removed.update(dict.fromkeys(dead_ends, iteration))
        iteration += 1
    return {
        page: (removed.get(page), [link for link in links if link not in removed])
        for page, links in graph.items()
    }


def compute_modularity(graph: AdjacencyLists, communities: dict) -> float:
    links = {
        (page, link)
        for page, targets in graph.items()
        for link in targets
        if link != page
    }
    volumes = Counter(communities[endpoint] for link in links for endpoint in link)
    internal_fraction = sum(
        communities[src] == communities[dst] for src, dst in links
    ) / len(links)
    return internal_fraction - sum(
        (volume / 2 / len(links)) ** 2 for volume in volumes.values()
    )


def compute_roc_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    scores, labels = zip(*scores_and_labels, strict=True)
    ranks = pd.Series(scores).rank()
    n_positive = sum(labels)
    u_statistic = ranks[list(labels)].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / n_positive / (len(labels) - n_positive)


def compute_k_cores(graph: AdjacencyLists) -> dict[str, tuple[int, int]]:
    """Compute the k-core decomposition by repeatedly removing a page of minimum degree."""
    neighbours = {page: set(links) - {page} for page, links in graph.items()}
    for page in graph:
        for other in neighbours[page]:
            neighbours[other].add(page)
    remaining = {page: set(adjacent) for page, adjacent in neighbours.items()}
    coreness = {}
    level = 0
    while remaining:
        page = min(remaining, key=lambda name: len(remaining[name]))
        coreness[page] = level = max(level, len(remaining[page]))
        for other in remaining.pop(page):
            remaining[other].remove(page)
    return {
        page: (k, sum(coreness[n] >= k for n in neighbours[page]))
        for page, k in coreness.items()
    }
