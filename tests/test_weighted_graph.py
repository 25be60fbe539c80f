"""Test that edge weights of high-degree pages are normalized without shuffling their edges."""

from lexigraph.operators.links.graph import build_graph_from_links
from lexigraph.plans import skew
from tests.calls import spy_on
from tests.frames import collect_by_key, create_df


def test_weight_normalization_shuffles_only_edges_of_low_degree_sources(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 400)
    salted_dfs = spy_on(monkeypatch, skew, "with_one_salt")
    rows = [
        link for n in range(20) for link in (("hub", f"p{n}", 2), (f"p{n}", "hub", 3))
    ]
    graph = build_graph_from_links(
        create_df(spark, rows, "src string, dst string, weight long")
    )
    assert collect_by_key(graph.edges.groupBy("share").count()) == {0.05: 20, 1.0: 20}
    assert salted_dfs[0].count() == 20
