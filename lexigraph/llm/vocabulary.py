"""Build a hash-partitioned vocabulary of any size, and encode texts as word ids.

Frequent words get small ids, so id sequences compress well. Ids are collision-free: a word's hash
only selects its partition, where words are compared by value.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm import mail
from lexigraph.llm.arrays import slices
from lexigraph.llm.blobs import (
    from_blob,
    pack_numbers,
    pack_words,
    to_blob,
    unpack_numbers,
    unpack_words,
)
from lexigraph.llm.documents import select_texts_with_id
from lexigraph.llm.words import WordSpans

START, END, UNKNOWN, _FIRST_WORD = range(4)

_ROW_BYTES = 32
_TEXTS_SCHEMA = "outline binary, codes binary, words binary"
_VOCAB_PARTS_SCHEMA = (
    "shard long, words binary, counts binary, n_words long, n_occurrences long"
)


class SplitTexts(NamedTuple):
    """A materialized table of about ``n_shards`` text shards, each dictionary-encoded by word."""

    shards: DataFrame
    n_shards: int
    n_texts: int


class EncodedTexts(NamedTuple):
    """The ids and training counts of one shard's words, with text boundaries at ``offsets``."""

    shard: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


def split_texts(docs: DataFrame, shard_bytes: int) -> SplitTexts:
    """Lowercase ASCII letters and split the texts on ASCII whitespace, without a shuffle."""
    texts = select_texts_with_id(docs)
    total_bytes, n_texts = texts.agg(
        F.sum(F.octet_length("text") + _ROW_BYTES), F.count("*")
    ).first()
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    shards = texts.mapInArrow(partial(_split_into_shards, shard_bytes), _TEXTS_SCHEMA)
    shards = shards.withColumn("shard", F.monotonically_increasing_id())
    return SplitTexts(mail.store_shards(shards, n_shards), n_shards, n_texts)


@dataclass(frozen=True)
class Vocabulary:
    """The distinct words of a corpus and their counts, materialized in ``n_parts`` partitions."""

    parts: DataFrame
    n_parts: int
    n_words: int
    n_occurrences: int

    @classmethod
    def of(cls, texts: SplitTexts) -> "Vocabulary":
        """Build a vocabulary by counting every word in the texts."""
        partial_counts = mail.map_shards(
            texts.shards, partial(_send_word_counts, texts.n_shards)
        )
        parts = mail.store_shards(
            mail.map_inboxes(partial_counts, _rank_words, _VOCAB_PARTS_SCHEMA),
            texts.n_shards,
        )
        totals = parts.agg(F.sum("n_words"), F.sum("n_occurrences")).first()
        return cls(parts, texts.n_shards, *(total or 0 for total in totals))

    def encode(
        self,
        texts: SplitTexts,
        transform: Callable[[EncodedTexts], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Encode each shard of training or unseen texts as word ids, then apply ``transform``."""
        words = texts.shards.select("shard", "words")
        requests = mail.map_shards(words, partial(_request_word_ids, self.n_parts))
        responses = mail.map_shards_with_inbox(
            self.parts, requests, partial(_reply_with_word_ids, self.n_parts)
        )
        encode_shard = partial(_encode_shard, self.n_parts)
        return mail.map_shards_with_inbox(
            texts.shards,
            responses,
            lambda shard, inbox: transform(encode_shard(shard, inbox)),
            schema,
        )


def _split_into_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_shard(doc_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        docs = pa.concat_batches(doc_batches)
        words = WordSpans.between_spaces(pc.ascii_lower(docs["text"]))
        codes, distinct_words = words.numbered()
        return mail.shard_row(
            outline=to_blob(docs["doc_id"].to_numpy(), words.offsets),
            codes=pack_numbers(codes[None]),
            words=pack_words(distinct_words)[0],
        )

    buffered, n_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        for row_slice in slices(sizes, shard_bytes // 8 + 1):
            buffered = [*buffered, batch[row_slice]]
            n_bytes = n_bytes + sizes[row_slice].sum()
            if n_bytes >= shard_bytes:
                yield build_shard(buffered)
                buffered, n_bytes = [], 0
    if buffered:
        yield build_shard(buffered)


def _route_words(n_parts: int, shard: mail.Shard) -> tuple[pa.Array, mail.Routes]:
    words, _ = unpack_words(shard["words"])
    return words, mail.Routes.to(WordSpans.whole(words).names() % n_parts)


def _send_word_counts(n_parts: int, shard: mail.Shard) -> pa.RecordBatch:
    words, routes = _route_words(n_parts, shard)
    word_blobs = pack_words(words.take(routes.order), routes.offsets)
    counts = routes.parts(np.bincount(*unpack_numbers(shard["codes"])).astype(np.int32))
    payloads = map(
        to_blob, (np.frombuffer(blob, np.uint8) for blob in word_blobs), counts
    )
    return mail.build_messages(shard["shard"], routes.receivers, payloads)


def _rank_words(inbox: mail.Inbox) -> pa.RecordBatch:
    word_blobs, counts = zip(*map(from_blob, inbox.letters))
    words = unpack_words(*map(bytes, word_blobs))[0].dictionary_encode()
    counts = np.bincount(words.indices, np.concatenate(counts)).astype(np.int64)
    lexical_order = pc.sort_indices(words.dictionary).to_numpy()
    order = lexical_order[np.argsort(-counts[lexical_order], kind="stable")]
    return mail.shard_row(
        shard=inbox.shard,
        words=pack_words(words.dictionary.take(order))[0],
        counts=pack_numbers(counts[None, order]),
        n_words=len(counts),
        n_occurrences=counts.sum(),
    )


def _request_word_ids(n_parts: int, shard: mail.Shard) -> pa.RecordBatch:
    words, routes = _route_words(n_parts, shard)
    payloads = pack_words(words.take(routes.order), routes.offsets)
    return mail.build_messages(shard["shard"], routes.receivers, payloads)


def _reply_with_word_ids(
    n_parts: int, part: mail.Shard | None, inbox: mail.Inbox
) -> pa.RecordBatch:
    if not inbox.letters:
        return inbox.reply([])
    requested_words, offsets = unpack_words(*inbox.letters)
    vocab_words = unpack_words(part["words"])[0] if part else requested_words[:0]
    counts = np.append(
        unpack_numbers(part["counts"]) if part else np.empty(0, np.int64), 0
    )
    rank = (
        pc.index_in(requested_words, vocab_words)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    ids = np.where(rank < 0, UNKNOWN, _FIRST_WORD + rank * n_parts + inbox.shard)
    return inbox.reply(
        map(pack_numbers, np.hsplit(np.stack([ids, counts[rank]]), offsets[1:-1]))
    )


def _encode_shard(n_parts: int, shard: mail.Shard, inbox: mail.Inbox) -> EncodedTexts:
    _, routes = _route_words(n_parts, shard)
    responses = np.hstack(
        [np.empty((2, 0), np.int64), *map(unpack_numbers, inbox.letters)]
    )
    ids, counts = routes.restored(responses).take(
        *unpack_numbers(shard["codes"]), axis=1
    )
    return EncodedTexts(shard["shard"], *from_blob(shard["outline"]), ids, counts)
