"""Toxicity scoring with two language models, trained on toxic and non-toxic texts.

Spark counts the bigrams of the labelled texts. Both models are broadcast, so scoring a corpus takes
a single scan with no shuffle. Platt scaling, fitted on held-out texts, converts the per-word
log-likelihood ratio into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.arrays import slices
from lexigraph.llm.documents import select_texts_with_id, text_or_empty
from lexigraph.llm.kneser_ney import (
    CONTRASTIVE_SMOOTHING,
    Bigrams,
    ClassModels,
    Smoothing,
)
from lexigraph.llm.memory import release_unused_memory
from lexigraph.llm.shards import shard_count
from lexigraph.plans.lineage import checkpoint, fresh_table, release_tables
from lexigraph.plans.ordering import add_running_total
from lexigraph.plans.skew import size_aware_join

THRESHOLD = 0.3
TRAINING_BYTES = 32 * 1024 * 1024

_FOLDS = 3
_ROW_BYTES = 128
_SLICE_BYTES = 1024 * 1024
_CLASSES = (0, 1)
_BIGRAM_COUNTS_SCHEMA = (
    "word long, stem long, context long, fold int, label int, n long, texts long"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The broadcast ``ClassModels`` and the linear calibration from their log-ratio to log-odds."""

    models: Broadcast
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text of any length is toxic. Null is treated as empty."""
        log_odds = _compute_log_ratio(self.models, text) * self.slope + self.intercept
        return 1 / (1 + F.exp(-log_odds))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training_bytes: int = TRAINING_BYTES,
    smoothing: Smoothing = CONTRASTIVE_SMOOTHING,
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1, ignoring the rest.

    ``training_bytes`` caps the training text per class. This also bounds the models, which hold at
    most one entry per training word. Whole documents are sampled by hash. Texts are deduplicated
    within each class, and null text is treated as empty. If only one class is present, every text
    gets that label as its score; with no labels, every text scores 0. Other columns are ignored.
    """
    labelled = _get_labelled_texts(docs, labels)
    label_counts = dict(labelled.groupBy("label").count().collect())
    sample = _sample_training_texts(docs, labelled, training_bytes)
    bigrams = _count_bigrams(sample)
    words = _count_words(bigrams)
    if len(label_counts) == len(_CLASSES):
        class_sizes = np.array([label_counts[label] for label in _CLASSES])
        coefs = _fit_platt_scaling(
            *_compute_out_of_fold_ratios(sample, bigrams, words, smoothing), class_sizes
        )
    else:
        coefs = 0.0, np.inf if 1 in label_counts else -np.inf
    model = ToxicityModel(_broadcast_models(bigrams, words, smoothing), *coefs)
    release_tables(labelled, bigrams, words)
    # Otherwise the driver would hold the memory used by the collected counts until it exits.
    release_unused_memory()
    return model


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Rows are scored independently."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def _get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(label, content, doc_id, size)``, deduplicated by label and content hash."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    doc_metadata = select_texts_with_id(docs).select(
        "doc_id",
        F.xxhash64("text").alias("content"),
        (F.octet_length("text") + _ROW_BYTES).alias("size"),
    )
    return fresh_table(
        doc_metadata.join(labels.filter(F.col("label").isin(*_CLASSES)), "doc_id")
        .groupBy("label", "content")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
    )


def _sample_training_texts(
    docs: DataFrame, labelled: DataFrame, training_bytes: int
) -> DataFrame:
    """Sample ``(label, fold, text)`` rows in hash order, up to ``training_bytes`` per class."""
    eligible = labelled.filter(F.col("size") <= training_bytes)
    totals = add_running_total(
        eligible, ["content"], F.col("size"), "total", within=["label"]
    )
    sampled_keys = fresh_table(
        totals.filter(F.col("total") <= training_bytes).drop("size", "total")
    )
    texts = select_texts_with_id(docs).withColumn("content", F.xxhash64("text"))
    n_partitions = shard_count(
        docs.sparkSession, training_bytes * len(_CLASSES), 8 * _SLICE_BYTES
    )
    sample = checkpoint(
        size_aware_join(texts, sampled_keys, ["doc_id", "content"])
        .repartition(n_partitions, "content")
        .distinct()
        .select(
            "label", F.pmod("content", F.lit(_FOLDS)).cast("int").alias("fold"), "text"
        )
    )
    release_tables(sampled_keys)
    return sample


def _count_bigrams(sample: DataFrame) -> DataFrame:
    """Count occurrences (``n``) and ``texts`` per ``(word, stem, context)``, by class and fold."""
    bigrams = sample.mapInArrow(_extract_bigrams, _BIGRAM_COUNTS_SCHEMA).repartition(
        "word", "context"
    )
    agg_exprs = [
        F.expr(
            f"sum(if(label = {label} AND fold = {fold}, {kind}, 0)) AS {kind}_{label}_{fold}"
        )
        for kind in ("n", "texts")
        for label in _CLASSES
        for fold in range(_FOLDS)
    ]
    return fresh_table(bigrams.groupBy("word", "stem", "context").agg(*agg_exprs))


def _count_words(bigrams: DataFrame) -> DataFrame:
    """Compute context and continuation counts per ``(word, stem)`` for ``ClassModels``.

    Each count is computed once per held-out fold and once over all folds.
    """
    count_exprs = {
        f"{label}_{left_out}": _sum_training_folds(label, left_out)
        for label in _CLASSES
        for left_out in range(_FOLDS + 1)
    }
    context_counts = bigrams.groupBy(F.col("context").alias("word")).agg(
        *(F.sum(count).alias(f"leads_{name}") for name, count in count_exprs.items())
    )
    continuation_counts = bigrams.groupBy("word", "stem").agg(
        *(
            F.count_if(count > 0).alias(f"follows_{name}")
            for name, count in count_exprs.items()
        )
    )
    return fresh_table(
        continuation_counts.join(context_counts, "word", "left").fillna(0)
    )


def _sum_training_folds(label: int, left_out: int, kind: str = "n") -> Column:
    return sum(
        F.col(f"{kind}_{label}_{fold}") for fold in range(_FOLDS) if fold != left_out
    )


def _extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield bigrams with their occurrence and text counts, pre-aggregated per slice of texts."""
    for batch in batches:
        for row_slice in slices(
            pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
        ):
            rows = batch[row_slice]
            bigrams = Bigrams.of(rows["text"])
            row_idx = np.repeat(np.arange(len(rows)), np.diff(bigrams.offsets))
            columns = {
                "word": bigrams.words,
                "stem": bigrams.stems,
                "context": bigrams.contexts,
            }
            columns |= {name: rows[name].take(row_idx) for name in ("fold", "label")}
            grouped = pa.table(columns | {"row": row_idx}).group_by(
                [*columns], use_threads=False
            )
            counts = grouped.aggregate([("row", "count"), ("row", "count_distinct")])
            yield from counts.rename_columns([*columns, "n", "texts"]).to_batches()
    release_unused_memory()


def _broadcast_models(
    bigrams: DataFrame, words: DataFrame, smoothing: Smoothing, left_out: int = _FOLDS
) -> Broadcast:
    """Estimate and broadcast the class models, holding out fold ``left_out`` (none by default)."""
    words = words.select(
        "word",
        "stem",
        *(
            F.col(f"{kind}_{label}_{left_out}").cast("int").alias(f"{kind}_{label}")
            for kind in ("leads", "follows")
            for label in _CLASSES
        ),
    )
    kind = "texts" if smoothing.discounts_repeats else "n"
    count_exprs = (
        _sum_training_folds(label, left_out, kind).alias(f"n_{label}")
        for label in _CLASSES
    )
    bigram_counts = bigrams.select("word", "context", *count_exprs)
    models = ClassModels.estimate(
        words.filter(F.col("follows_0") + F.col("follows_1") > 0).toArrow(),
        bigram_counts.filter(
            F.greatest("n_0", "n_1") > smoothing.pair_discount
        ).toArrow(),
        smoothing,
    )
    return bigrams.sparkSession.sparkContext.broadcast(tuple(models))


def _compute_out_of_fold_ratios(
    sample: DataFrame, bigrams: DataFrame, words: DataFrame, smoothing: Smoothing
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sampled text's log-ratio under models of the other folds, and its label."""
    fold_scores = []
    for fold in range(_FOLDS):
        fold_models = _broadcast_models(bigrams, words, smoothing, left_out=fold)
        ratio = _compute_log_ratio(fold_models, F.col("text")).alias("ratio")
        fold_scores.append(
            sample.filter(F.col("fold") == fold).select(ratio, "label").toArrow()
        )
        fold_models.unpersist()
    scored = pa.concat_tables(fold_scores).sort_by(
        [("ratio", "ascending"), ("label", "ascending")]
    )
    return scored["ratio"].to_numpy(), scored["label"].to_numpy()


def _compute_log_ratio(models: Broadcast, text: Column) -> Column:
    @F.arrow_udf("double")
    def log_ratio(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            score_texts = ClassModels(*models.value).log_ratios
            row_slices = slices(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
            yield pa.array(
                np.concatenate(
                    [
                        np.empty(0),
                        *(score_texts(texts[row_slice]) for row_slice in row_slices),
                    ]
                )
            )
        release_unused_memory()

    return log_ratio(F.coalesce(text, F.lit("")))


def _fit_platt_scaling(
    ratios: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, weighting classes by their pre-sampling sizes."""
    prior = class_sizes / class_sizes.sum()
    prior_coefs = np.array([0.0, np.log(prior[1] / prior[0])])
    sample_sizes = np.bincount(labels, minlength=len(_CLASSES))
    if (
        not sample_sizes.all()
        or ratios[labels == 1].mean() <= ratios[labels == 0].mean()
    ):
        return tuple(prior_coefs.tolist())
    weights = (prior / sample_sizes)[labels]
    targets = np.array([1, sample_sizes[1] + 1])[labels] / (sample_sizes[labels] + 2)
    design = np.column_stack([ratios, np.ones(len(ratios))])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs, improvement = prior_coefs, np.inf
    while improvement > 1e-12:
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T * (weights * probs * (1 - probs)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (weights * (targets - probs)))[0]
        while (improvement := loss(coefs) - loss(coefs + step)) < 0:
            step /= 2
        coefs = coefs + step
    return tuple(coefs.tolist())
