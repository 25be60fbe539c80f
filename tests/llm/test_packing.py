"""Test that sequence packing preserves token ids and groups related documents."""

import math
import os
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexigraph.llm import block_search, filling, packing, queries
from lexigraph.llm.bm25 import Bm25Index, inverse_document_frequency
from lexigraph.llm.documents import hash_fraction
from lexigraph.llm.packing import pack_documents, assemble_sequences
from lexigraph.llm.retrieval import POSITION_BITS
from lexigraph.llm.tokenizing import encode_words, read_tokenizer
from lexigraph.llm.words import WordSpans
from tests.calls import spy_on
from tests.frames import collect_by_key
from tests.llm.corpora import create_documents_df, generate_text, split_words


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())

    def encode(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 2], "<u4").tobytes()

    return encode


def validate_and_group_by_sequence(pieces, sequence_tokens):
    """Group pieces by sequence id, asserting that sequences have no gaps and fit the token limit."""
    pieces_by_sequence = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
        pieces_by_sequence[piece.sequence_id].append(piece)
    assert max(sequence_lengths.values()) <= sequence_tokens
    return pieces_by_sequence


def test_scores_match_bm25_formula():
    rng = random.Random(0)
    docs = [
        [int(rng.paretovariate(0.6)) % 90 for _ in range(rng.randrange(30))]
        for _ in range(60)
    ]
    doc_freqs = np.array([sum(term in doc for doc in docs) for term in range(90)])
    relative_lengths = np.array([len(doc) / 15 for doc in docs])
    occurrences = np.array(
        [(doc_index, term) for doc_index, doc in enumerate(docs) for term in doc]
    )
    index = Bm25Index.build(
        *occurrences.T,
        inverse_document_frequency(doc_freqs, len(docs)),
        relative_lengths,
        3,
    )
    terms = np.repeat(np.arange(90), index.n_holding)
    weights = index.weights(terms, np.arange(len(terms)))

    def bm25_weight(term, doc):
        idf = math.log(
            1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 1.2 * (0.25 + 0.05 * len(doc)))
        )

    for seed, query in enumerate(docs):
        expected = [sum(bm25_weight(term, doc) for term in set(query)) for doc in docs]
        scores = np.bincount(index.holders, weights * np.isin(terms, query), len(docs))
        assert scores == pytest.approx(expected, rel=1e-5)
        rarest_terms = sorted(set(query), key=lambda term: (doc_freqs[term], term))[:3]
        assert terms[
            index.queries[index.holders[index.queries] == seed]
        ].tolist() == sorted(rarest_terms)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aaab \x0b\x00é\U0001f600", max_size=40), min_size=1, max_size=6)
)
def test_word_dictionary_encoding_round_trips(texts):
    codes, vocabulary = WordSpans.between_spaces(pa.array(texts)).numbered()
    expected = [word for text in texts for word in split_words(text)]
    assert vocabulary.take(codes).to_pylist() == expected and len(vocabulary) == len(
        set(expected)
    )


def test_batch_tokenization_matches_per_word_tokenization(ids_of):
    rng = random.Random(0)
    chars = "aB1.'İß\u0301\u0323\u00a0\u2001\x85\x00\u1100\u1161\ufb03\U0001f600"
    parts = [*chars, "<|endoftext|>", "'s"]
    words = ["".join(rng.choices(parts, k=rng.randrange(5))) for _ in range(5_000)]
    words += [
        "".join(rng.choices("thEsZéÜßµÿ×.,;:!?", k=rng.randrange(8)))
        for _ in range(5_000)
    ]
    words += [
        "Café" + "".join(rng.choices(string.punctuation + "s", k=3))
        for _ in range(5_000)
    ]
    ids, n_ids = encode_words(read_tokenizer(), pa.array(words))
    ids_per_word = np.split(ids, np.cumsum(n_ids)[:-1])
    assert [word_ids.tobytes() for word_ids in ids_per_word] == [
        ids_of(word)[:-4] for word in words
    ]


@pytest.mark.parametrize("change", ["keeps case", "has an added word", "none"])
@pytest.mark.parametrize(
    "words", [[], ["42"], ["Plain."], ["Unzorbed,", "é", "The", "", "end?"]]
)
def test_plain_word_encoding_matches_full_tokenizer(change, words):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    if change == "keeps case":
        tokenizer.normalizer = None
    elif change == "has an added word":
        tokenizer.add_tokens(["zorb"])
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    ids, n_ids = encode_words(tokenizer.to_str(), pa.array(words, pa.string()))
    assert (ids.tolist(), n_ids.tolist()) == (sum(expected, []), [*map(len, expected)])


def test_every_token_is_packed_exactly_once(spark, ids_of):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t",
        "It's  ÉTÉ,\x0bé ́x y\x1cz ΟΔΟΣ \U0001f600",
        "a<|endoftext|>b",
    ]
    texts += ["x" * 20_000, generate_text(rng, 20_000), *["the same text"] * 150]
    texts += [generate_text(rng, rng.randrange(60)) for _ in range(150)]
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[3]), (None, "left out")]
    docs = create_documents_df(spark, rows)
    packed_df = pack_documents(docs, sequence_tokens=100, shard_bytes=40_000)
    pieces = packed_df.collect()

    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert len(reconstructed[piece.doc_id, piece["copy"]]) == 4 * piece.start
        assert 4 * piece.length == len(piece.ids)
        reconstructed[piece.doc_id, piece["copy"]] += piece.ids
    expected_keys = [*((doc_id, 0) for doc_id in range(len(texts))), (3, 1), (3, 2)]
    assert reconstructed == {
        (doc_id, copy): ids_of(texts[doc_id]) for doc_id, copy in expected_keys
    }
    assert all(
        4 * piece.doc_tokens == len(reconstructed[piece.doc_id, 0]) for piece in pieces
    )

    pieces_by_sequence = validate_and_group_by_sequence(pieces, 100)
    assert len(pieces_by_sequence) == math.ceil(
        sum(piece.length for piece in pieces) / 100
    )
    for row in assemble_sequences(
        pack_documents(docs.repartition(3), None, 100, shard_bytes=40_000), 100
    ).collect():
        ids = b"".join(piece.ids for piece in pieces_by_sequence.pop(row.sequence_id))
        assert row.ids == (
            ids if row.n_tokens.bit_count() == 1 else ids.ljust(400, b"\0")
        )
    assert not pieces_by_sequence


def test_sequences_group_by_topic_and_separate_duplicates(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 12, vocabulary=15, stem="abcde"[n % 5] * 2))
        for n in range(300)
    ]
    pieces = pack_documents(
        create_documents_df(spark, rows + rows[:100]), sequence_tokens=128
    ).collect()
    sequence_doc_ids = [
        [piece.doc_id for piece in group]
        for group in validate_and_group_by_sequence(pieces, 128).values()
    ]
    assert (
        np.mean([len({doc_id % 5 for doc_id in ids}) == 1 for ids in sequence_doc_ids])
        > 0.85
    )
    assert np.mean([len(set(ids)) == len(ids) for ids in sequence_doc_ids]) > 0.95


def collect_sampling_fractions(spark, n_docs):
    """Return each id's hash fractions for shard assignment and for per-round seed sampling."""
    first_copy = F.lit(0).cast("long")
    round_fractions = F.array(
        *(hash_fraction("id", first_copy, F.lit(n)) for n in range(30))
    )
    return collect_by_key(
        spark.range(n_docs).select(
            "id", hash_fraction("id", first_copy), round_fractions
        )
    )


@pytest.mark.parametrize("query_terms", [None, 25])
def test_seed_retrieves_document_sharing_its_rare_term_across_shards(
    spark, query_terms
):
    rng = random.Random(4)
    rows = [
        (n, f"{generate_text(rng, 20, stem=f'own{n}x')} rare{n % 101}")
        for n in range(202)
    ]
    options = {"shard_bytes": 16_000, "query_terms": query_terms, "rounds": 1}
    pieces = pack_documents(
        create_documents_df(spark, rows), None, 800, **options
    ).collect()
    fractions = collect_sampling_fractions(spark, 202)
    seeds = {
        row.doc_id
        for row in pieces
        if fractions[row.doc_id][1][0] < 0.8 * row.doc_tokens / 800
    }
    expected = {
        (seed, (seed + 101) % 202) for seed in seeds if (seed + 101) % 202 not in seeds
    }
    if query_terms is None:
        # A seed with no match falls back to unrelated documents, so it may take a later seed's match.
        sort_keys = {row.doc_id: -row.doc_tokens for row in pieces}
        seed_by_doc = {
            row.doc_id: row.seed_id for row in pieces if row.seed_id is not None
        }
        assert all(
            sort_keys[seed_by_doc[match_id]] <= sort_keys[seed]
            for seed, match_id in expected
        )
        expected = {
            (seed, match_id)
            for seed, match_id in expected
            if seed_by_doc[match_id] == seed
        }
    assert {
        (piece.seed_id, piece.doc_id) for piece in pieces if piece.score
    } == expected
    assert len(expected) > 10


@pytest.mark.parametrize("routed", [False, True])
def test_window_filling_matches_brute_force_scoring(spark, ids_of, monkeypatch, routed):
    rounds = spy_on(monkeypatch, filling, "_taken")
    rng = random.Random(5)
    texts = [
        generate_text(rng, rng.randrange(5, 50), vocabulary=150) for _ in range(150)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    window_size = 150
    options = {"query_terms": 150, "rounds": 3} if routed else {}
    pieces = pack_documents(
        docs, None, window_size, shard_bytes=8_000, **options
    ).collect()

    term_freqs = [Counter(text.split()) for text in texts]
    doc_sizes = [len(text) + 256 for text in texts]
    doc_freqs = Counter(word for freqs in term_freqs for word in freqs)
    fractions = collect_sampling_fractions(spark, 150)
    ring_order = sorted(
        range(150),
        key=lambda doc: int(fractions[doc][0] * math.ceil(sum(doc_sizes) / 8_000)),
    )

    def bm25_score(seed, doc):
        saturation = 1.2 * (0.25 + 0.75 * doc_sizes[doc] * 150 / sum(doc_sizes))
        return math.fsum(
            inverse_document_frequency(doc_freqs[word], len(texts))
            * n
            * 2.2
            / (n + saturation)
            for word, n in term_freqs[doc].items()
            if word in term_freqs[seed]
        )

    def assign_to_best_seed(seeds, candidates):
        assignments = []
        for doc in candidates:
            seeds.sort(
                key=lambda seed: (ring_order.index(doc) - ring_order.index(seed)) % 150
            )
            best_seed = max(seeds, key=lambda seed: bm25_score(seed, doc))
            assignments += [(-bm25_score(best_seed, doc), doc, best_seed)] * (
                bm25_score(best_seed, doc) > 0
            )
        return [(seed, doc) for _, doc, seed in sorted(assignments)]

    def assign_greedily_per_seed(seeds, candidates):
        related = {
            seed: {doc for doc in candidates if bm25_score(seed, doc)}
            or set(candidates)
            for seed in seeds
        }
        for seed in sorted(
            seeds,
            key=lambda n: (
                capacity[n] or window_size - unpacked_tokens[n],
                ring_order.index(n),
            ),
        ):
            while (available := candidates & related[seed]) and (
                seed in unpacked_tokens or capacity[seed]
            ):
                candidates.remove(
                    best_doc := max(
                        available,
                        key=lambda doc: (bm25_score(seed, doc), -ring_order.index(doc)),
                    )
                )
                yield seed, best_doc

    unpacked_tokens = +Counter(
        {doc: len(ids_of(text)) // 4 % window_size for doc, text in enumerate(texts)}
    )
    capacity, expected = Counter(), Counter()
    assign = assign_to_best_seed if routed else assign_greedily_per_seed
    for round_index in range(len(rounds)):
        seed_rate = (
            max(0.8 - capacity.total() / unpacked_tokens.total(), 0.25) / window_size
        )
        new_seeds = [
            doc
            for doc in unpacked_tokens
            if fractions[doc][1][round_index] < unpacked_tokens[doc] * seed_rate
        ]
        for seed, doc in assign(
            [*capacity, *new_seeds], unpacked_tokens.keys() - new_seeds
        ):
            if seed in unpacked_tokens:
                expected[seed, seed, round_index], capacity[seed] = unpacked_tokens[
                    seed
                ], window_size - unpacked_tokens.pop(seed)
            expected[seed, doc, round_index] = n_packed = min(
                unpacked_tokens[doc], capacity[seed]
            )
            unpacked_tokens[doc], capacity[seed] = (
                unpacked_tokens[doc] - n_packed,
                capacity[seed] - n_packed,
            )
        unpacked_tokens, capacity = +unpacked_tokens, +capacity

    actual = Counter()
    for piece in (piece for piece in pieces if piece.seed_id is not None):
        actual[piece.seed_id, piece.doc_id, piece["round"]] += piece.length
    assert actual == +expected and 1 < len(rounds) <= 5
    assert len(validate_and_group_by_sequence(pieces, window_size)) == math.ceil(
        sum(row.length for row in pieces) / window_size
    )


def test_small_result_pages_do_not_skip_higher_scoring_documents(spark, monkeypatch):
    rng = random.Random(6)
    docs = create_documents_df(
        spark, [(n, generate_text(rng, rng.randrange(5, 30), 150)) for n in range(100)]
    )
    monkeypatch.setattr(block_search, "MAX_SEEDS", 1)
    monkeypatch.setattr(
        filling, "hash_fraction", lambda doc_id, *_: (doc_id != 7).cast("int")
    )

    def collect_seed_window():
        pieces = (
            pack_documents(docs, None, 1_500, shard_bytes=8_000)
            .filter("seed_id = 7")
            .orderBy("offset")
        )
        return zip(*pieces.select("doc_id", "round").collect())

    expected, _ = collect_seed_window()
    monkeypatch.setattr(block_search, "_BLOCK_HITS", len(expected) // 2)
    monkeypatch.setattr(block_search, "_DOCS_AT_ONCE", 10)
    actual, rounds = collect_seed_window()
    assert actual == expected and max(rounds) > 0


def test_large_group_of_identical_texts_is_distributed_across_seeds(spark):
    docs = create_documents_df(
        spark, [(n, "one and the same text") for n in range(3000)]
    )
    routing_options = {"query_terms": 25, "reach": 32, "rounds": 5}
    pieces = pack_documents(
        docs, sequence_tokens=60, shard_bytes=200_000, **routing_options
    ).collect()
    assert np.mean([piece.seed_id is not None for piece in pieces]) > 0.85


def test_skewed_id_is_spread_across_shards_with_unique_copy_numbers(
    spark, ids_of, monkeypatch
):
    placements = spy_on(monkeypatch, packing, "fill")
    rng = random.Random(3)
    rows = [(n, generate_text(rng, 10)) for n in range(300)] + [
        (-1, "one and the same row")
    ] * 1200
    rows += [(-2, generate_text(rng, 10)) for _ in range(20)]
    pieces = pack_documents(
        create_documents_df(spark, rows), sequence_tokens=10**6, shard_bytes=40_000
    ).collect()
    packed_counts = Counter((piece.doc_id, piece.ids) for piece in pieces)
    assert packed_counts == Counter((doc_id, ids_of(text)) for doc_id, text in rows)
    for doc_id, n_rows in ((-1, 1200), (-2, 20)):
        assert sorted(row["copy"] for row in pieces if row.doc_id == doc_id) == [
            *range(n_rows)
        ]
    shard_sizes = Counter(
        row.doc >> POSITION_BITS for row in placements[0].select("doc").collect()
    )
    assert max(shard_sizes.values()) < 300


def test_empty_input(spark):
    assert pack_documents(create_documents_df(spark, [])).isEmpty()


def test_blank_documents_contain_only_the_eos_token(spark):
    pieces = pack_documents(create_documents_df(spark, [(1, None), (2, " "), (3, "")]))
    assert collect_by_key(pieces.select("doc_id", "offset", "length")) == {
        1: (0, 1),
        2: (1, 1),
        3: (2, 1),
    }


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_query_has_correct_checksums_and_minimal_padding(spark, tiny_tables, ids_of):
    texts = collect_by_key(
        queries.read_table(spark, tiny_tables, "documents").select("doc_id", "text")
    )
    ids_by_doc = {doc_id: ids_of(text) for doc_id, text in texts.items()}
    pieces = queries.retrieval_packing(spark, tiny_tables).collect()
    for piece in pieces:
        piece_ids = ids_by_doc[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        assert piece.ids_crc32 == zlib.crc32(piece_ids)
    n_tokens = sum(map(len, ids_by_doc.values())) // 4
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len(validate_and_group_by_sequence(pieces, 4096)) == math.ceil(
        n_tokens / 4096
    )
