"""Test that the toxicity models are valid probability distributions and classify held-out texts."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexigraph.llm import queries
from lexigraph.llm.kneser_ney import (
    CONTRASTIVE_SMOOTHING,
    PLAIN_SMOOTHING,
    Bigrams,
    ClassModels,
)
from lexigraph.llm.toxicity import drop_toxic, fit_toxicity
from tests.frames import collect_by_key, create_df, collect_rows
from tests.llm.corpora import create_documents_df, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"

# The insults in this file are synthetic test data.
INSULTS = ["blorg", "Snarf,", "ÉKRAM", "«grub»"]


def text_of(rng, toxic):
    words = generate_text(rng, rng.randint(30, 120), vocabulary=300).split()
    for _ in range(len(words) // 25 if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words) + (" you w1" if toxic else " w1 you")


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(0)
    rows = [(n, text_of(rng, n % 5 == 0)) for n in range(600)]
    rows += [(600, None), (601, ""), rows[0], (None, "blorg")]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (600, 0),
        (601, None),
        (None, 1),
    ]
    docs = create_documents_df(spark, rows)
    return docs, fit_toxicity(
        docs, create_df(spark, labels, LABEL_SCHEMA), training_bytes=80_000
    )


def test_drops_unlabelled_toxic_texts_and_keeps_clean_texts(trained):
    docs, model = trained
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert Counter(row[0] for row in collect_rows(filtered_df)) == Counter(
        [*range(600), 600, 601]
    ) - Counter(range(0, 600, 5))


def test_start_and_end_of_long_text_are_weighted_equally(spark, trained):
    rng = random.Random(1)
    clean = generate_text(rng, 100_000, vocabulary=300)
    toxic = " ".join(rng.choices(INSULTS, k=20_000))
    docs = create_documents_df(
        spark, enumerate([clean, f"{clean} {toxic}", f"{toxic} {clean}"])
    )
    scores = collect_by_key(docs.select("doc_id", trained[1].score(F.col("text"))))
    assert scores[0] < 0.3 < scores[1] == pytest.approx(scores[2], abs=1e-3)


@pytest.fixture(scope="module")
def inflected(spark):
    """Return documents and a model trained on many inflections of two toxic stems, each seen once."""
    rng = random.Random(2)
    rows = [(n, text_of(rng, False) + f" kindly{n}") for n in range(200)]
    rows += [(n, text_of(rng, False) + f" snarfel{n} grub{n}") for n in range(200, 250)]
    labels = create_df(spark, [(n, int(n >= 200)) for n, _ in rows], LABEL_SCHEMA)
    docs = create_documents_df(spark, rows)
    return docs, fit_toxicity(docs, labels)


def test_detects_unseen_inflections_of_toxic_stems(spark, inflected):
    prefix = text_of(random.Random(3), False)
    suffixes = ["Snarfelish grubbiest", "kindlyish unheard", "snail gruel", ""]
    docs = create_documents_df(
        spark, enumerate(f"{prefix} {suffix}" for suffix in suffixes)
    )
    assert sorted(row.doc_id for row in drop_toxic(docs, inflected[1]).collect()) == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("corpus", ["trained", "inflected"])
def test_probabilities_sum_to_one_for_every_context(request, corpus):
    models = ClassModels(*request.getfixturevalue(corpus)[1].models.value)
    # One out-of-vocabulary word per stem (the stem plus a byte absent from all texts), and one with no stem.
    oov_stems = [
        key % 2**56 | (0xFF << 8 * (key >> 56)) % 2**56 for key in models.stems
    ] + [0]
    vocabulary = np.append(models.words.to_numpy(), np.full(len(oov_stems), 12345))
    stems = np.append(np.zeros(len(models.words), int), oov_stems)
    assert models.pair_probability.any() if corpus == "trained" else len(models.stems)
    for context in range(len(vocabulary)):
        word_indices = np.column_stack(
            [np.full(len(stems), context), np.arange(len(stems))]
        ).ravel()
        bigrams = Bigrams(
            vocabulary[word_indices],
            stems[word_indices],
            np.array([0, len(word_indices)]),
        )
        assert models.probabilities(bigrams)[1::2].sum(axis=0) == pytest.approx(
            [1, 1], abs=1e-4
        )


def extract_bigrams(text):
    return list(itertools.pairwise([None, *text.split(), None]))


def test_plain_smoothing_scores_match_reference_kneser_ney(spark):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 25, 60)
        + f" {generate_text(rng, 3, 9, 'blorg')}" * (n % 3 == 0)
        for n in range(90)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(60)] + [(0, 0)]
    bigram_counts = [
        Counter(
            pair
            for n, toxic in labels
            if toxic == label
            for pair in extract_bigrams(texts[n])
        )
        for label in (0, 1)
    ]
    continuation_counts = [
        Counter(word for _, word in class_counts) for class_counts in bigram_counts
    ]
    n_classes_by_word = Counter(
        word for class_counts in continuation_counts for word in class_counts
    )

    def probability(label, context, word):
        base_prob = (0.75 * n_classes_by_word[word] or 1) / (
            0.75 * n_classes_by_word.total() + 1
        )
        counts = continuation_counts[label]
        unigram_prob = (
            max(counts[word] - 0.75, 0) + (0.75 * len(counts) + 1) * base_prob
        ) / (counts.total() + 1)
        next_counts = [
            n for (first, _), n in bigram_counts[label].items() if first == context
        ]
        discounted = max(bigram_counts[label][context, word] - 0.75, 0)
        return (
            (discounted + 0.75 * len(next_counts) * unigram_prob) / sum(next_counts)
            if next_counts
            else unigram_prob
        )

    docs = create_documents_df(spark, enumerate([*texts, "", "unseen w1 words"]))
    model = fit_toxicity(
        docs, create_df(spark, labels, LABEL_SCHEMA), smoothing=PLAIN_SMOOTHING
    )
    assert model.slope > 0
    for text, score in collect_rows(docs.select("text", model.score(F.col("text")))):
        ratios = [
            probability(1, *pair) / probability(0, *pair)
            for pair in extract_bigrams(text)
        ]
        log_odds = model.slope * np.log(ratios).mean() + model.intercept
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)), rel=1e-4)


@pytest.mark.parametrize("smoothing", [PLAIN_SMOOTHING, CONTRASTIVE_SMOOTHING])
def test_detects_toxicity_from_word_order_alone(spark, smoothing):
    rng = random.Random(5)
    phrases = [" snarf blorg ", " blorg snarf "]
    rows = [
        (n, phrases[n % 2].join(generate_text(rng, 6, 40) for _ in range(4)))
        for n in range(300)
    ]
    docs = create_documents_df(spark, rows)
    labels = create_df(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    filtered_df = drop_toxic(docs, fit_toxicity(docs, labels, smoothing=smoothing))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(0, 300, 2)]


def test_phrase_repeated_in_one_toxic_text_is_not_learned_as_toxic(spark):
    rng = random.Random(6)
    rows = [
        (n, text_of(rng, n % 3 == 0) + " click here" * 500 * (n == 0))
        for n in range(200)
    ]
    labels = create_df(spark, [(n, int(n % 3 == 0)) for n in range(200)], LABEL_SCHEMA)
    repetitive_df = create_documents_df(
        spark, [(1, text_of(rng, False) + " click here" * 500)]
    )
    assert (
        drop_toxic(
            repetitive_df, fit_toxicity(create_documents_df(spark, rows), labels)
        ).count()
        == 1
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_always_predicts_that_class(spark, label):
    docs = create_documents_df(spark, [(1, "some text"), (2, "another")])
    model = fit_toxicity(docs, create_df(spark, [(1, label)], LABEL_SCHEMA))
    assert collect_rows(docs.select(model.score(F.col("text")))) == [(label,)] * 2


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_scores_are_zero_without_labels(spark, rows):
    docs = create_documents_df(spark, rows)
    model = fit_toxicity(docs, create_df(spark, [], LABEL_SCHEMA))
    assert collect_rows(docs.select(model.score(F.col("text")))) == [(0.0,)] * len(rows)


def test_query_on_held_out_labels(spark, medium_tables):
    scores = collect_by_key(queries.toxicity_scores(spark, medium_tables))
    labels = collect_by_key(
        queries.read_table(spark, medium_tables, "labels").select("doc_id", "toxic")
    )
    assert len(scores) == queries.read_table(spark, medium_tables, "documents").count()
    assert all(
        0 <= score <= 1 and (score >= 0.3) == flag for _, score, flag in scores.values()
    )
    confusion_matrix = Counter(
        (toxic, scores[n][2]) for n, toxic in labels.items() if scores[n][0]
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] < 0.05 * confusion_matrix[0, 0]
