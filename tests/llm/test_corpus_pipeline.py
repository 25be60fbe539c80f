"""End-to-end tests that every pipeline stage is applied and clean documents get packed."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.frames import create_df
from tests.llm.corpora import generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run_on(spark, tmp_path, monkeypatch):
    """Return a pipeline runner that reports the output chunks and each stage's input IDs."""
    stage_inputs = {}

    def instrument_stage(name, stage):
        def run_stage(spark, docs, folder):
            assert docs.columns[:5] == DOCUMENT_SCHEMA.split()[::2]
            stage_inputs[name] = Counter(
                row.doc_id for row in docs.select("doc_id").collect()
            )
            return stage(spark, docs, folder)

        return name, run_stage

    def run_pipeline(rows, labels):
        docs = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        create_df(spark, labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return corpus_pipeline.run(spark, str(tmp_path)).collect(), stage_inputs

    stages = [instrument_stage(name, stage) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return run_pipeline


def test_each_stage_receives_previous_stage_output(run_on):
    rng = random.Random(0)
    texts = {n: generate_text(rng, 80, vocabulary=200) for n in range(100)}
    # "blorg" is a made-up stand-in for a toxic word.
    texts |= {
        n: " blorg ".join(generate_text(rng, 20, 200) for _ in range(4))
        for n in range(100, 140)
    }
    texts |= {200: generate_text(rng, 30_000, 200), 201: None, 202: "", 203: texts[0]}
    texts[204] = texts[200].upper()
    rows = [
        (n, text, None, "small" if 1 <= n <= 3 else None, None)
        for n, text in texts.items()
    ]
    labels = [(n, int(n >= 100)) for n in range(20, 130)]

    rows.append((6, generate_text(rng, 80, vocabulary=200), None, None, None))
    chunks, stage_inputs = run_on(
        [*rows, rows[5], (None, "no id", None, None, None)], labels
    )

    clean_ids = {*range(100), *range(200, 205)}
    assert stage_inputs["exact_dedup"] == Counter([*clean_ids, 5, 6, None])
    assert stage_inputs["near_dedup"] == Counter([*clean_ids - {0, 201}, 6])
    assert stage_inputs["mixing"] == Counter([*clean_ids - {0, 201, 204}, 6])
    assert [stage_inputs["packing"][n] for n in (1, 2, 3)] == [3, 3, 3]
    assert (
        Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
        == stage_inputs["packing"]
    )


def test_empty_input(run_on):
    assert run_on([], [])[0] == []
