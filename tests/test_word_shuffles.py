"""Test that stopword filtering and lookups of frequent words avoid shuffling tokens."""

from pyspark.sql import functions as F

from lexigraph.operators.words.tokens import build_word_sequences
from lexigraph.plans import skew
from tests.calls import spy_on
from tests.frames import create_df, collect_rows, create_string_df
from tests.test_plan_shapes import operators


def test_word_sequences_shuffle_lines_once_and_never_tokens(spark):
    lines = create_string_df(
        spark, "text", ["b the a b", "b the a b", "the", None, "c"]
    )
    sequences = build_word_sequences(lines, create_string_df(spark, "word", ["the"]))
    assert operators(sequences).count("Exchange") == 1
    assert sorted(collect_rows(sequences)) == [(["b", "a", "b"], 2), (["c"], 1)]


def test_partial_broadcast_join_shuffles_only_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 400)
    salted_dfs = spy_on(monkeypatch, skew, "with_one_salt")
    counts = [("common", 50), *((f"rare-{n}", 1) for n in range(20))]
    tokens = create_string_df(
        spark, "word", [word for word, n in counts for _ in range(n)]
    )
    joined = skew.partial_broadcast_join(
        tokens, create_df(spark, counts, "word string, n long"), ["word"], F.col("n")
    )
    assert sorted(collect_rows(joined)) == sorted(
        (word, n) for word, n in counts for _ in range(n)
    )
    assert salted_dfs[0].count() == 20
