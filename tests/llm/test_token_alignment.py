"""Test token alignment against a reference that tokenizes whole texts and aligns them byte by byte."""

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexigraph.llm import queries, tokenizer_pairs
from lexigraph.llm.token_alignment import tokenize_with_both
from lexigraph.llm.tokenizer_pairs import (
    DEFAULT_FILES,
    TokenizerPair,
    read_tokenizer_files,
)
from tests.frames import collect_by_key, collect_rows
from tests.llm.corpora import create_documents_df, generate_text, sha256

TEXT_FRAGMENTS = [*"ab T1.'   \n\t\r\x00\x85  　éßя́中\U0001f600", "'s", "ing", " the"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>", "<unk>", "<0x41>"]


@pytest.fixture(scope="module")
def tokens_of():
    """Return a function that encodes a text with tokenizers A and B as (token ID, byte length) lists."""
    a_path, b_path = (
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in DEFAULT_FILES
    )
    tokenizer_a = Tokenizer.from_file(a_path)
    tokenizer_b = SentencePieceProcessor(model_file=b_path)
    tokenizer_a.encode_special_tokens = True

    def id_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        if tokenizer_b.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def tokenize(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(id_to_bytes, b_ids)) != f" {text}".encode():
            return [], []
        a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        return [(n, len(tokenizer_a.id_to_token(n))) for n in a_ids], [
            (n, len(id_to_bytes(n))) for n in b_ids
        ]

    return tokenize


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(*read_tokenizer_files(None, None))


def reference_alignment(a_tokens, b_tokens):
    """Return the aligned token ID pairs and the alignment groups serialized as strings."""
    a_token_by_byte, b_token_by_byte = (
        [
            (position, token_id)
            for position, (token_id, n_bytes) in enumerate(tokens)
            for _ in range(n_bytes)
        ]
        for tokens in (a_tokens, b_tokens)
    )
    links = sorted(set(zip(a_token_by_byte, b_token_by_byte, strict=True)))
    groups = []
    for a, b in links:
        if not groups or (a not in groups[-1][0] and b not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][a], groups[-1][1][b] = str(a[1]), str(b[1])
    serialized_groups = [
        "|".join(",".join(side.values()) for side in group) for group in groups
    ]
    return [(a[1], b[1]) for a, b in links], serialized_groups


def brute_force(rows, tokenize):
    docs = [(doc_id, *tokenize(text)) for doc_id, text in rows if doc_id is not None]
    alignments = [reference_alignment(a, b) for _, a, b in docs]
    counts = Counter(link for links, _ in alignments for link in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return sorted(
        (doc_id, len(a), len(b), len(groups), len(links), ";".join(groups))
        + (
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(map(counts.get, links)),
        )
        for (doc_id, a, b), (links, groups) in zip(docs, alignments, strict=True)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "▁"])).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(pair, tokens_of, texts):
    for side, (ids, n_ids) in enumerate(pair.encode(pa.array(texts))):
        expected = [
            [token_id for token_id, _ in tokens_of(text)[side]] for text in texts
        ]
        assert (ids.tolist(), n_ids.tolist()) == (
            sum(expected, []),
            [*map(len, expected)],
        )


def test_chunk_cache_eviction_does_not_change_token_ids(pair, monkeypatch):
    texts = pa.array(["some words here", "more words"])
    expected = [side.ids.tolist() for side in pair.encode(texts)]
    monkeypatch.setattr(tokenizer_pairs, "_REMEMBERED_BYTES", 0)
    assert [side.ids.tolist() for side in pair.encode(texts)] == expected


@pytest.mark.parametrize("plan", ["broadcast", "join"])
def test_edge_case_rows_match_brute_force(spark, request, tokens_of, plan):
    if plan == "join":
        request.getfixturevalue("as_if_large")
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "a ",
        "not ▁ spelt out",
        "x" * 30_000,
        generate_text(rng, 30_000),
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(80))) for _ in range(150)
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "left out")]
    result = tokenize_with_both(create_documents_df(spark, rows)).alignments()
    assert sorted(collect_rows(result)) == brute_force(rows, tokens_of)


def test_scores_links_with_pair_counts_from_another_corpus(spark):
    counts = tokenize_with_both(
        create_documents_df(spark, [(1, "the the"), (2, "the")])
    ).pair_counts()
    scored_df = tokenize_with_both(
        create_documents_df(spark, [(3, "the cat the")])
    ).alignments(counts)
    assert collect_rows(scored_df.select("n_links", "n_best", "count_sum")) == [
        (3, 2, 4)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_tokens(spark, rows):
    result = tokenize_with_both(create_documents_df(spark, rows)).alignments()
    assert collect_rows(result) == [(1, 0, 0, 0, 0, "", 0, 0)] * len(rows)


def test_query_matches_brute_force(spark, tiny_tables, tokens_of):
    docs = queries.read_table(spark, tiny_tables, "documents").select("doc_id", "text")
    assert collect_by_key(queries.token_alignment(spark, tiny_tables)) == {
        doc_id: (*sizes, n_best, count_sum, groups and sha256(groups))
        for doc_id, *sizes, groups, n_best, count_sum in brute_force(
            docs.collect(), tokens_of
        )
    }
