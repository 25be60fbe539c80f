"""Link farm detection from link structure and PageRank. Page names are not used as features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.graph import Graph, build_graph_from_adjacency
from lexigraph.operators.links.pagerank import compute_graph_ranks
from lexigraph.operators.links.passes import reverse_edges
from lexigraph.plans.layout import choose_num_partitions
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import size_aware_join

REGULARISATION = 0.01

# Training converges when the loss changes by less than TOLERANCE and fails if it hits PASS_LIMIT.
TOLERANCE = 1e-6
PASS_LIMIT = 1_000

# Link farm pages tend to have reciprocal links and inbound links from low-ranked pages.
_FEATURE_COLUMNS = [
    "log_rank",
    "log_targets",
    "log_senders",
    "returned_out",
    "returned_in",
]


def score_spam(
    adjacency: DataFrame, spam_labels: DataFrame, held_out: Column
) -> DataFrame:
    """Fit a logistic regression and return ``(page, role, p_spam)`` for every page.

    ``spam_labels`` has one ``(page, spam)`` row per labelled page, and ``held_out`` selects the
    rows to exclude from training. ``role`` is ``train``, ``held_out`` or ``unlabelled``. The model
    uses each page's own features, plus the mean features and training labels of its out-neighbours
    and in-neighbours. If the training set lacks either class, all pages get the same probability.
    """
    labels = spam_labels.select(
        "page",
        F.when(held_out, "held_out").otherwise("train").alias("role"),
        F.when(~held_out, F.col("spam").cast("double")).alias("label"),
    )
    graph = (
        build_graph_from_adjacency(adjacency)
        .with_page_columns(labels)
        .with_stored_edges()
    )
    n_train, n_spam = graph.nodes.agg(
        F.count("label"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (n_spam + 1) / (n_train + 2)
    role = F.coalesce("role", F.lit("unlabelled")).alias("role")
    if n_spam in (0, n_train):
        return graph.nodes.select("page", role, F.lit(base_rate).alias("p_spam"))

    pages = checkpoint(graph.nodes.join(_build_features(graph, base_rate), "id"))
    pages = pages.withColumn("features", array_to_vector(F.col("features")))
    n_partitions = choose_num_partitions(adjacency.sparkSession, n_train)
    train_df = pages.dropna(subset="label").repartition(n_partitions, "id")
    estimator = LogisticRegression(
        regParam=REGULARISATION, tol=TOLERANCE, maxIter=PASS_LIMIT
    )
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= PASS_LIMIT:
        raise RuntimeError(f"the spam model did not converge in {PASS_LIMIT} passes")
    p_spam = vector_to_array(F.col("probability"))[1]
    return model.transform(pages).select("page", role, p_spam.alias("p_spam"))


def _build_features(graph: Graph, base_rate: float) -> DataFrame:
    """Return ``(id, features)``. Self-loops are excluded to avoid leaking a page's own label."""
    neighbour_pairs = checkpoint(_build_neighbour_pairs(graph.edges))
    is_outbound = F.col("sends")
    is_inbound = F.col("receives")
    out_degree, in_degree, n_reciprocal = map(
        F.count_if, (is_outbound, is_inbound, is_outbound & is_inbound)
    )
    degree_features = neighbour_pairs.groupBy("id").agg(
        F.log1p(out_degree).alias("log_targets"),
        F.log1p(in_degree).alias("log_senders"),
        F.try_divide(n_reciprocal, out_degree).alias("returned_out"),
        F.try_divide(n_reciprocal, in_degree).alias("returned_in"),
    )
    node_features = checkpoint(
        compute_graph_ranks(graph)
        .select("id", F.log("rank").alias("log_rank"))
        .join(degree_features, "id", "left")
        .fillna(0.0)
        .join(graph.nodes.select("id", "label"), "id")
    )

    neighbour_aggs, fallbacks = {}, {}
    for prefix, condition in (("targets", is_outbound), ("senders", is_inbound)):
        for feature in _FEATURE_COLUMNS:
            neighbour_aggs[f"{prefix}_{feature}"] = F.avg(
                F.when(condition, F.col(feature))
            )
            fallbacks[f"{prefix}_{feature}"] = F.col(feature)
        centred_label = F.when(condition, F.col("label") - base_rate)
        neighbour_aggs[f"{prefix}_spam"] = F.sum(centred_label) / (
            F.count(centred_label) + 1
        )
        fallbacks[f"{prefix}_spam"] = F.lit(0.0)
    neighbour_features = (
        size_aware_join(
            neighbour_pairs, node_features.withColumnRenamed("id", "other"), ["other"]
        )
        .groupBy("id")
        .agg(*(expr.alias(name) for name, expr in neighbour_aggs.items()))
    )
    features = F.array(
        *_FEATURE_COLUMNS,
        *(F.coalesce(name, fallback) for name, fallback in fallbacks.items()),
    )
    return node_features.join(neighbour_features, "id", "left").select(
        "id", features.alias("features")
    )


def _build_neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Return ``(id, other, sends, receives)``: link direction flags per pair, minus self-loops."""
    edges = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    is_outbound = F.col("outward")
    return (
        edges.withColumn("outward", F.lit(True))
        .union(reverse_edges(edges).withColumn("outward", F.lit(False)))
        .groupBy(F.col("src").alias("id"), F.col("dst").alias("other"))
        .agg(
            F.bool_or(is_outbound).alias("sends"),
            F.bool_or(~is_outbound).alias("receives"),
        )
    )
