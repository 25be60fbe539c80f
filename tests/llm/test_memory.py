"""Tests that scoring and packing use little off-heap memory and retain little in workers."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

import corpus_pipeline
from lexigraph.llm import block_search, mail, tokenizing, toxicity
from lexigraph.llm.blobs import to_blob
from tests.frames import create_df
from tests.llm.corpora import create_documents_df, generate_text


def test_toxicity_model_receives_small_batches(spark, tmp_path, monkeypatch):
    n_bytes, n_oversized = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_slices = toxicity.slices
    original_conf = spark.conf.getAll

    def record_slices(lengths, budget):
        n_bytes.add(int(lengths.sum()))
        n_oversized.add(int(lengths.sum() > 2 * budget))
        return original_slices(lengths, budget)

    monkeypatch.setattr(toxicity, "slices", record_slices)
    text = generate_text(random.Random(0), 10_000)
    docs = create_documents_df(spark, [(n, text) for n in range(300)])
    create_df(spark, [(0, 0)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.remove_toxic(spark, docs, str(tmp_path)).count() == 300
    assert n_bytes.value >= 300 * len(text) and n_oversized.value == 0
    assert spark.conf.getAll == original_conf


def test_assigns_hits_to_seeds_without_deserializing_all_pages():
    n_mergers, n_seeds, page_size = 32, 16, 2_000
    docs = np.tile(np.arange(page_size), n_seeds)
    ones = np.ones(len(docs), np.int32)
    payload = to_blob(np.full(n_seeds, page_size), ones, docs, ones)
    inbox = mail.Inbox(0, np.arange(n_mergers), [payload] * n_mergers)
    seeds = page_size + np.arange(n_mergers * n_seeds)
    tracemalloc.start()
    try:
        assignments = block_search._assign_hits_to_seeds(
            seeds, np.full(len(seeds), 2), inbox
        ).to_pydict()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert assignments["doc"] == [*range(2 * len(seeds))]
    assert assignments["seed"] == np.repeat(seeds, 2).tolist()
    assert assignments["fills"] == [False, True] * len(seeds)
    assert peak < n_mergers * docs.nbytes


def test_tokenizer_reloads_after_cache_is_cleared():
    definition = tokenizing.read_tokenizer()
    words = pa.array(["Two", "words"])
    ids, _ = tokenizing.encode_words(definition, words)
    tokenizing.clear_tokenizer_cache()
    assert tokenizing._load_tokenizer.cache_info().currsize == 0
    assert tokenizing.encode_words(definition, words)[0].tolist() == ids.tolist()
