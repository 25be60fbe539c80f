"""Check core physical plans: few shuffles, partial aggregation, no Python UDFs or cross joins."""

import pytest
from pyspark.sql import functions as F

from lexigraph import common_words
from lexigraph.jobs.ranks import advance_state
from lexigraph.models import topics
from lexigraph.operators.links.flow import RankRule, make_credit_step
from lexigraph.operators.links.graph import build_graph_from_adjacency
from lexigraph.operators.links.hits import compute_hits
from lexigraph.operators.links.passes import held_links, iterate
from lexigraph.operators.links.structure import compute_degrees
from lexigraph.queries import pages, ranks, words
from lexigraph.sources import link_files
from lexigraph.sources.tables import Tables
from tests.calls import spy_on
from tests.frames import adjacency, collect_by_key, create_string_df


def operators(df):
    """Return the operator names in the DataFrame's physical plan, in pre-order."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        yield node.nodeName()
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def test_top_common_words_shuffle_once_and_read_only_text_column(
    spark, tiny_tables, capsys
):
    tables = Tables(spark, tiny_tables)
    stopwords = create_string_df(spark, "word", ["the"])
    result = common_words(
        tables.read("corpus_left"), tables.read("corpus_right"), stopwords, k=5
    )
    op_names = operators(result)
    assert op_names.count("Exchange") == 1 and op_names.count("HashAggregate") == 2
    assert "TakeOrderedAndProject" in op_names and "BroadcastHashJoin" in op_names
    result.explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema: struct<text:string>") == 2


@pytest.mark.parametrize("steps", [1, 5])
def test_rank_iteration_shuffles_once_without_reshuffling_links(
    spark, tiny_tables, as_if_large, steps
):
    graph = build_graph_from_adjacency(Tables(spark, tiny_tables).adjacency())
    with held_links(graph.edges, graph.sending) as links:
        step = make_credit_step(links, {"rank": RankRule.uniform(1, 0.85)})
        contributions = step(
            graph.nodes.select("id", F.lit(0.0).alias("rank"))
        ).checkpoint()
        op_names = operators(iterate(step, contributions, steps))
    assert op_names.count("Exchange") == steps
    assert "Sort" not in op_names and "ReusedExchange" not in op_names


def test_hub_links_are_salted_across_partitions(spark, as_if_large):
    skewed_src = F.when(F.col("id") < 900, 0).otherwise(F.col("id"))
    edges = spark.range(1_000).select(skewed_src.alias("src"), F.col("id").alias("dst"))
    with held_links(edges.checkpoint()) as links:
        partition_sizes = collect_by_key(
            links.send(spark.range(1_000)).groupBy(F.spark_partition_id()).count()
        )
        op_names = operators(iterate(links.step(F.count("*")), spark.range(1_000), 5))
    assert (
        sum(partition_sizes.values()) == 1_000 and max(partition_sizes.values()) < 500
    )
    # Only node values are shuffled, twice per step: by salted key, then by destination.
    assert op_names.count("Exchange") == 2 * 5


def test_each_input_line_is_parsed_once(spark, tmp_path, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    lines = create_string_df(spark, "line", ["1\t2\t3"]).withColumn(
        "file", F.lit("made-up")
    )
    lines = lines.mapInArrow(count_reads, lines.schema)
    monkeypatch.setattr(link_files, "read_traced_lines", lambda *_: lines)
    advance_state(spark, "state", f"{tmp_path}/strict")
    advance_state(spark, "state", f"{tmp_path}/lenient", quarantine=f"{tmp_path}/bad")
    compute_hits(link_files.read_adjacency(spark, "graph"), iterations=1).collect()
    compute_degrees(link_files.read_adjacency(spark, "graph")).collect()
    assert read_count.value == 4


def test_degrees_avoid_per_link_hash_aggregation(spark):
    result = compute_degrees(
        adjacency(spark, ["a\tb\ta\tb", "b\tc", "b\tb\td", "c\tb"])
    )
    assert operators(result).count("HashAggregate") == 2
    assert collect_by_key(result) == {
        "a": (True, 3, 1, 1),
        "b": (True, 1, 3, 2),
        "c": (True, 1, 1, 1),
        "d": (False, 0, 0, 0),
    }


def test_top_k_per_group_limit_is_applied_before_shuffle(spark, tiny_tables):
    assert (
        operators(ranks.rank_contributors(spark, tiny_tables)).count("WindowGroupLimit")
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        words.source_overlap_matrix,
        ranks.site_rank_totals,
        pages.linked_pages_common_words,
    ],
)
def test_no_cross_joins_or_python_udfs(spark, tiny_tables, query):
    op_names = " ".join(operators(query(spark, tiny_tables)))
    assert not any(
        part in op_names for part in ("Cartesian", "NestedLoop", "Python", "Pandas")
    )


def test_large_topic_model_is_shuffled_instead_of_page_words(
    spark, awkward_tables, as_if_large, monkeypatch
):
    iterations = spy_on(monkeypatch, topics._MixtureTrainer, "_next_bags")
    topics.fit_topics(
        *Tables(spark, awkward_tables).comparison(), n_topics=2, tolerance=9
    )
    op_names = operators(iterations[-1])
    assert (
        "Exchange" in op_names
        and "Exchange" not in op_names[: op_names.index("Scan ExistingRDD")]
    )
