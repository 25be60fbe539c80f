"""Check that models recover planted structure, generalise to held-out data and handle edge cases."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexigraph.models import communities as louvain
from lexigraph.models import link_spam
from lexigraph.models import topics as mixtures
from lexigraph.models.communities import detect_communities
from lexigraph.models.link_prediction import suggest_links
from lexigraph.models.link_spam import score_spam
from lexigraph.models.side_classifier import classify_sides
from lexigraph.models.topics import compare_by_topics, fit_topics
from lexigraph.models.usage_shift import compute_usage_shift, build_word_vectors
from lexigraph.plans import blocks
from lexigraph.queries import learning
from lexigraph.sources.tables import Tables
from tests import brute_force
from tests.calls import spy_on
from tests.frames import (
    adjacency,
    collect_by_key,
    create_df,
    collect_rows,
    create_string_df,
)


def test_side_classifier_auc_on_held_out_lines(spark, medium_tables):
    result = learning.corpus_side_classifier(spark, medium_tables).collect()
    held_out = [(row.p_left, row.side == "left") for row in result if row.held_out]
    assert brute_force.compute_roc_auc(held_out) > 0.78


def test_side_classifier_scores_each_line_with_words_once_by_text(
    spark, awkward_tables, as_if_large
):
    stopwords = brute_force.read_table_lines(awkward_tables, "stopword_lines")
    texts = {
        (side, row["line_id"]): row["text"]
        for side in ("left", "right")
        for row in brute_force.table(awkward_tables, f"corpus_{side}")
        if brute_force.words(row["text"], stopwords)
    }
    result = collect_rows(learning.corpus_side_classifier(spark, awkward_tables))
    assert sorted(row[:2] for row in result) == sorted(texts)
    score_by_text = {}
    for side, line_id, held_out, p_left in result:
        assert held_out == (line_id % 5 == 0) and 0 <= p_left <= 1
        assert score_by_text.setdefault(texts[side, line_id], p_left) == p_left


def test_held_out_lines_do_not_leak_into_training(spark):
    left = create_df(spark, [(1, "sun"), (2, "unseen")], "line_id long, text string")
    right = create_df(spark, [(1, "rain")], "line_id long, text string")
    result = classify_sides(left, right, None, held_out=F.col("line_id") == 2)
    assert result.filter("held_out").first().p_left == 0.5


def test_spam_classifier_auc_on_held_out_pages(spark, medium_tables):
    reviews = sorted(
        brute_force.table(medium_tables, "page_reviews"), key=lambda r: r["review_id"]
    )
    verdicts = {row["page"]: row for row in reviews if row["spam"] is not None}
    adjacency_lists = brute_force.build_adjacency_lists(
        brute_force.read_table_lines(medium_tables, "adjacency_lines")
    )
    result = collect_by_key(learning.link_spam_classifier(spark, medium_tables))
    assert result.keys() == adjacency_lists.keys()
    held_out = []
    for page, (role, p_spam) in result.items():
        assert 0 <= p_spam <= 1
        if page not in verdicts:
            assert role == "unlabelled"
        elif verdicts[page]["review_id"] % 5:
            assert role == "train"
        else:
            assert role == "held_out"
            held_out.append((p_spam, verdicts[page]["spam"]))
    assert brute_force.compute_roc_auc(held_out) > 0.88


def test_held_out_labels_do_not_leak_into_training(spark, as_if_large):
    links = adjacency(spark, ["a\tb\tb", "b\ta\tc", "c\td", "d\td", "alone", None])
    scores = []
    for held_out_label in (True, False):
        rows = [("a", True), ("d", False), ("b", held_out_label)]
        verdicts = create_df(spark, rows, "page string, spam boolean")
        scores.append(
            collect_by_key(
                score_spam(links, verdicts, F.col("page") == "b").drop("role")
            )
        )
    assert len(scores[0]) == 5 and scores[0] == pytest.approx(scores[1])


def test_spam_classifier_raises_if_not_converged(spark, tiny_tables, monkeypatch):
    monkeypatch.setattr(link_spam, "PASS_LIMIT", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        learning.link_spam_classifier(spark, tiny_tables)


def test_single_class_labels_give_constant_probability(spark):
    verdicts = create_df(spark, [("a", False)], "page string, spam boolean")
    result = collect_by_key(
        score_spam(adjacency(spark, ["a\tb"]), verdicts, F.lit(False))
    )
    assert result == {"a": ("train", 1 / 3), "b": ("unlabelled", 1 / 3)}


def test_link_prediction_beats_popularity_baseline(spark, medium_tables):
    old_links = defaultdict(set)
    new_links = defaultdict(set)
    for page, _, links in collect_rows(Tables(spark, medium_tables).rank_state()):
        old_links[page].update(links)
    for page, links in collect_rows(Tables(spark, medium_tables).adjacency()):
        new_links[page].update(links)
    popular = [
        name
        for name, _ in Counter(
            x for page in old_links for x in old_links[page]
        ).most_common()
    ]
    baseline_hits = sum(
        len(
            new_links[page].intersection(
                [x for x in popular if x != page and x not in links][:5]
            )
        )
        for page, links in old_links.items()
    )
    result = collect_rows(learning.link_prediction(spark, medium_tables))
    assert sorted(row[:2] for row in result) == [
        (p, i) for p in sorted(old_links) for i in range(1, 6)
    ]
    assert len({(page, target) for page, _, target, _ in result}) == len(result)
    for page, _, target, hit in result:
        assert (
            target != page
            and target not in old_links[page]
            and hit == (target in new_links[page])
        )
    assert sum(hit for *_, hit in result) > 1.5 * baseline_hits


def test_top_k_suggestions_are_prefix_of_full_ranking(
    spark, awkward_tables, as_if_large
):
    crawl = Tables(spark, awkward_tables).rank_state()
    excluded_targets = defaultdict(set)
    for page, _, links in collect_rows(crawl):
        excluded_targets[page].update([page, *links])
    all_pages = set().union(*excluded_targets.values())
    full_ranking = collect_rows(suggest_links(crawl, k=len(all_pages)))
    candidates = [
        (page, target)
        for page in excluded_targets
        for target in all_pages - excluded_targets[page]
    ]
    assert sorted((page, target) for page, _, target, _ in full_ranking) == sorted(
        candidates
    )
    assert sorted(collect_rows(suggest_links(crawl, k=2))) == sorted(
        r for r in full_ranking if r[1] <= 2
    )


def test_detects_planted_communities(spark, as_if_large):
    cliques = [[f"{name}{i}" for i in range(6)] for name in "abc"]
    lines = ["\t".join([page, *clique]) for clique in cliques for page in clique]
    lines[0] += "\tb0"
    lines += ["alone", "selfish\tselfish", None]
    ranks = brute_force.pagerank(lines)
    expected = {}
    for members in (*cliques, ["alone"], ["selfish"]):
        top_page = min(members, key=lambda page: (-round(ranks[page], 9), page))
        expected |= dict.fromkeys(
            members,
            (members[0], len(members), top_page, pytest.approx(ranks[top_page])),
        )
    assert collect_by_key(detect_communities(adjacency(spark, lines))) == expected


def test_louvain_raises_if_level_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(louvain, "SWEEP_LIMIT", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        detect_communities(adjacency(spark, ["a\tb", "c\td"]))


def test_communities_have_higher_modularity_than_sites(
    spark, medium_tables, monkeypatch
):
    levels = spy_on(monkeypatch, louvain, "_move_nodes")
    adjacency_lists = brute_force.build_adjacency_lists(
        brute_force.read_table_lines(medium_tables, "adjacency_lines")
    )
    communities = collect_by_key(
        learning.link_communities(spark, medium_tables).select("page", "community")
    )
    sites = {page: page.split("/")[0] for page in adjacency_lists}
    assert communities.keys() == adjacency_lists.keys()
    assert (
        brute_force.compute_modularity(adjacency_lists, communities)
        > brute_force.compute_modularity(adjacency_lists, sites) + 0.1
    )
    assert brute_force.compute_modularity(adjacency_lists, communities) > 0.625
    assert max(sweeps for _, sweeps in levels) > 8


def get_pages_with_words(tables_dir):
    stopwords = set(brute_force.read_table_lines(tables_dir, "stopword_lines"))
    return {
        (side, row["page"])
        for side in ("left", "right")
        for row in brute_force.table(tables_dir, f"corpus_{side}")
        if row["page"] is not None and brute_force.words(row["text"], stopwords)
    }


def test_topic_purity_against_unseen_review_labels(spark, medium_tables):
    tables = Tables(spark, medium_tables)
    pages = learning.page_topics(spark, medium_tables)
    assert sorted(row[:2] for row in collect_rows(pages)) == sorted(
        get_pages_with_words(medium_tables)
    )
    subjects = tables.reviews().select("page", F.col("topic").alias("subject")).dropna()
    subject_counts = defaultdict(Counter)
    for topic, subject in collect_rows(
        pages.join(subjects, "page").select("topic", "subject")
    ):
        subject_counts[topic][subject] += 1
    n_majority = sum(max(counts.values()) for counts in subject_counts.values())
    assert n_majority > 0.65 * sum(counts.total() for counts in subject_counts.values())


def test_corpus_topics_count_every_page_with_words(spark, tiny_tables):
    result = learning.corpus_topics(spark, tiny_tables).collect()
    page_counts = {
        side: sum(row[f"pages_{side}"] for row in result) for side in ("left", "right")
    }
    assert page_counts == Counter(side for side, _ in get_pages_with_words(tiny_tables))


def test_pages_with_only_rare_words_or_punctuation_default_to_largest_topic(spark):
    rows = [(f"page-{n}", "sun rain " * 40) for n in range(9)]
    rows += [
        ("rare", " ".join(f"once{n}" for n in range(5_000))),
        ("dots", "..."),
        ("empty", " "),
    ]
    corpus = create_df(spark, rows, "page string, text string")
    topics = collect_by_key(
        fit_topics(corpus, corpus.limit(0), n_topics=2).pages.drop("side")
    )
    assert len(topics) == 11 and topics["rare"] == topics["dots"] == 1


def test_topic_training_uses_block_messages_and_is_independent_of_block_size(
    spark, monkeypatch
):
    rng = random.Random(2)
    vocabularies = [
        [f"{domain}{i}" for i in range(9)] + ["and"] for domain in ("river", "money")
    ]
    rows = [
        (f"page-{n}", " ".join(rng.choices(vocabularies[n % 3 == 0], k=20)))
        for n in range(60)
    ]
    corpus = create_df(spark, rows, "page string, text string")
    expected = {f"page-{n}": 1 + (n % 3 == 0) for n in range(60)}
    assert (
        collect_by_key(
            fit_topics(corpus, corpus.limit(0), n_topics=2).pages.drop("side")
        )
        == expected
    )
    monkeypatch.setattr(blocks, "BLOCK_LINKS", 400)
    monkeypatch.setattr(mixtures, "BLOCK_LINKS", 10)
    iterations = spy_on(monkeypatch, mixtures._MixtureTrainer, "_next_bags")
    assert (
        collect_by_key(
            fit_topics(corpus, corpus.limit(0), n_topics=2).pages.drop("side")
        )
        == expected
    )
    assert iterations[-1].count() == 12


def test_fit_topics_reads_each_line_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(text):
        read_count.add(1)
        return text

    rng = random.Random(2)
    vocabularies = [
        [f"{domain}{i}" for i in range(9)] + ["and"] for domain in ("river", "money")
    ]
    rows = [
        (f"page-{n}", " ".join(rng.choices(vocabularies[n % 3 == 0], k=20)))
        for n in range(60)
    ]
    corpus = create_df(spark, rows, "page string, text string")
    instrumented_df = corpus.withColumn(
        "text", F.udf(count_read).asNondeterministic()("text")
    )
    pages = fit_topics(instrumented_df, corpus.limit(0), n_topics=2).pages.drop("side")
    assert collect_by_key(pages) == {f"page-{n}": 1 + (n % 3 == 0) for n in range(60)}
    assert read_count.value == len(rows)


def test_topic_shares_sum_to_one_on_edge_case_rows(spark, awkward_tables, as_if_large):
    topics = fit_topics(*Tables(spark, awkward_tables).comparison(), n_topics=3)
    result = compare_by_topics(topics).collect()
    assert sum(row.share_left for row in result) == pytest.approx(1)
    assert sum(row.share_right for row in result) == pytest.approx(1)
    assert all(row.shared == min(row.share_left, row.share_right) for row in result)


def test_word_with_two_senses_has_largest_usage_shift(spark, as_if_large):
    rng = random.Random(4)
    domain_words = {
        domain: [f"{domain}{i}" for i in range(8)] for domain in ("river", "money")
    }

    def make_corpus(sense):
        vocabularies = [
            words + ["bank"] * (domain == sense)
            for domain, words in domain_words.items()
        ]
        lines = [
            " the ".join(rng.choices(rng.choice(vocabularies), k=6)) for _ in range(400)
        ]
        return create_string_df(
            spark, "text", [*lines, None, "", *[f"{sense}0 {sense}1"] * 500]
        )

    vectors = build_word_vectors(
        make_corpus("river"),
        make_corpus("money"),
        create_string_df(spark, "word", ["the"]),
    )
    first, *others = compute_usage_shift(vectors).collect()
    assert (first.word, first.cosine, len(others)) == ("bank", 0.0, 16)
    assert (
        first.left_context in domain_words["river"]
        and first.right_context in domain_words["money"]
    )
    assert all(row.shift < first.shift / 3 and row.cosine > 0.5 for row in others)


def test_contexts_unique_to_one_corpus_give_largest_usage_shift(spark):
    def make_corpus(side, before, after):
        lines = [f"{before} bank {after} stays the same {side}{n}" for n in range(50)]
        return create_string_df(spark, "text", [*lines, "alone"])

    vectors = build_word_vectors(
        make_corpus("l", "river", "water"), make_corpus("r", "money", "loan")
    )
    first, *others = compute_usage_shift(vectors).collect()
    assert (first.word, first.cosine, first.n_contexts) == ("bank", 0.0, 4)
    assert first.shift == pytest.approx(4 * 49 / (4 * 49 + 20))
    assert {row.word for row in others} == {"stays", "the", "same", "alone"}
    assert ("alone", 0.0, 0.0, 0, None, None) in others


def test_usage_shift_covers_every_common_word(spark, tiny_tables):
    stopwords = set(brute_force.read_table_lines(tiny_tables, "stopword_lines"))
    left, right = (
        {
            w
            for row in brute_force.table(tiny_tables, name)
            for w in brute_force.words(row["text"])
        }
        for name in ("corpus_left", "corpus_right")
    )
    shifts = collect_by_key(learning.common_word_usage_shift(spark, tiny_tables))
    assert shifts.keys() == (left & right) - stopwords


def test_usage_shift_separates_stable_and_shifted_specialist_terms(
    spark, medium_tables
):
    result = learning.specialist_usage_shift(spark, medium_tables)
    shifts = result.filter("n_contexts >= 30").collect()
    shifted_terms = [row for row in shifts if row.shift > 0.5]
    # About 20% of terms change domain. The rest shift slightly because some context words change too.
    assert 0.15 < len(shifted_terms) / len(shifts) < 0.3
    assert sum(0.35 < row.shift <= 0.5 for row in shifts) < len(shifted_terms) / 3
