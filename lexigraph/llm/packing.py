"""Pack documents into training sequences, each filled with a seed document's lexical neighbours.

1. Documents are hash-partitioned into shards by id. Rows of a skewed id are spread across shards.
2. Each shard's distinct words are shuffled so that every word is tokenized once and gets its
   corpus-wide document frequency. Both results are sent back to the shard.
3. Each shard stores its words' token ids and its BM25 index.
4. In each round, seeds query the index for unused documents to fill their windows (``filling``).
5. Each shard receives its documents' placements and slices their token ids into pieces.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm import mail
from lexigraph.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)
from lexigraph.llm.blobs import (
    from_blob,
    pack_numbers,
    pack_words,
    to_blob,
    unpack_numbers,
    unpack_words,
)
from lexigraph.llm.block_search import BlockSearch
from lexigraph.llm.bm25 import Bm25Index, inverse_document_frequency, term_frequencies
from lexigraph.llm.documents import hash_fraction, select_texts_with_id, split_by_id
from lexigraph.llm.filling import fill
from lexigraph.llm.memory import (
    release_unused_memory,
    returning_memory,
    limit_arrow_batch_size,
)
from lexigraph.llm.retrieval import POSITION_BITS, RoutedSearch
from lexigraph.llm.tokenizing import (
    encode_words,
    clear_tokenizer_cache,
    gathered,
    read_tokenizer,
)
from lexigraph.llm.words import WordSpans
from lexigraph.plans.lineage import fresh_table, release_tables
from lexigraph.plans.ordering import expand_range, add_running_total

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
SHARD_BYTES = 8 * 1024 * 1024

_ROW_BYTES = 256
_SLICE_WORDS = 2**16

_SPLIT_SCHEMA = f"shard long, outline binary, codes binary, questions array<struct<{mail.MESSAGE_SCHEMA}>>"
_STORED_SCHEMA = (
    "shard long, outline binary, codes binary, lexicon binary, index binary"
)
_DOCUMENTS_SCHEMA = "doc long, doc_id long, copy long, doc_tokens long, subject long, first_sequence long"
_PIECES_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary, seed_id long, round long, score double"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    shard_bytes: int = SHARD_BYTES,
    query_terms: int | None = None,
    reach: int | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    The columns are ``(doc_id, copy, start, length, doc_tokens, sequence_id, offset, ids, ...)``.
    A document is encoded as its token ids followed by ``end_id``, so a null or empty text yields
    only ``end_id``. A piece holds ``length`` ids starting at ``start``, as little-endian uint32,
    and is placed at ``offset`` in its sequence. For a piece in a window, ``seed_id``, ``round`` and
    ``score`` identify the seed that retrieved it, the retrieval round and the match score. All
    sequences but one are full.

    By default a seed queries with all its terms and takes the top-scoring unused documents in the
    corpus, which is quadratic in corpus size. Setting ``query_terms`` makes the search approximate
    and linear: a seed queries only that many of its rarest terms and reads ``reach`` postings per
    term. This finds near-duplicates but misses documents that share only the most common words. If
    ``rounds`` is limited, anything left unused or unfilled afterwards is packed in term order.

    Duplicates are kept: rows with the same id are numbered by ``copy`` and never share a window.
    Score ties go to the smaller id. Rows with a null id are dropped, other columns are ignored, and
    an empty table yields no pieces. Text length is limited only by task memory, at 30 bytes per
    byte of text. The result is independent of the partitioning and the cluster.
    """
    if any(n is not None and n < 1 for n in (sequence_tokens, query_terms, reach)):
        raise ValueError(
            "the sequence length, the query terms and the reach must be at least 1"
        )
    if reach and not query_terms:
        raise ValueError("a reach needs a number of query terms")
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    texts_df = select_texts_with_id(docs)
    row_size = (F.octet_length("text") + _ROW_BYTES).alias("size")
    sizes_df = fresh_table(texts_df.select("doc_id", row_size))
    total_bytes, n_documents = sizes_df.agg(F.sum("size"), F.count("*")).first()
    texts_df = _with_first_copy(texts_df, _find_skewed_ids(sizes_df, shard_bytes))
    release_tables(sizes_df)
    if not n_documents:
        return spark.createDataFrame([], _PIECES_SCHEMA)

    n_shards = math.ceil(total_bytes / shard_bytes)
    packer = _Packer(
        tokenizer, end_id, query_terms, n_shards, n_documents, total_bytes / n_documents
    )
    sharded_df = texts_df.withColumn(
        "shard", F.floor(hash_fraction("doc_id", "first_copy") * n_shards)
    )
    encoded_df = sharded_df.groupBy("shard").applyInArrow(
        lambda rows: packer.split(rows), _SPLIT_SCHEMA
    )
    with limit_arrow_batch_size(spark):
        encoded_df = mail.store_shards(encoded_df, n_shards)
        responses_df = mail.map_inboxes(
            encoded_df.select(F.inline("questions")), packer.answer
        )
        indexed_df = mail.map_shards_with_inbox(
            encoded_df.drop("questions"), responses_df, packer.store, _STORED_SCHEMA
        )
        indexed_df = mail.store_shards(indexed_df, n_shards)
    release_tables(encoded_df)

    documents_df = mail.map_shards(
        indexed_df.select("shard", "outline"),
        lambda row: _build_document_rows(sequence_tokens, row),
        _DOCUMENTS_SCHEMA,
    )
    if query_terms is None:
        search = BlockSearch(indexed_df, n_shards, sequence_tokens)
    else:
        search = RoutedSearch(indexed_df, n_shards, reach)
    with limit_arrow_batch_size(spark):
        pieces = fill(fresh_table(documents_df), search, sequence_tokens, rounds)
    pieces = pieces.withColumn("shard", F.shiftright("doc", POSITION_BITS)).groupBy(
        "shard"
    )
    cogrouped = indexed_df.drop("index").groupBy("shard").cogroup(pieces)
    return cogrouped.applyInArrow(
        lambda shard, shard_pieces: _slice_token_ids(shard, shard_pieces),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad pieces into ``(sequence_id, n_tokens, doc_ids, ids)`` training rows.

    A sequence whose length is a power of two can be batched as is, so it is not padded.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        token_ids, 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.when(F.bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded_ids)
        .alias("ids"),
    )


def _compute_chain_positions(indexed_df: DataFrame, sequence_tokens: int) -> DataFrame:
    """Return ``(shard, places)`` with each document's chain and its position in that chain."""
    shards, metadata_blobs = zip(
        *sorted(indexed_df.select("shard", "outline").collect())
    )
    doc_ids, lengths = zip(*map(from_blob, metadata_blobs))
    offsets = lengths_to_offsets([*map(len, doc_ids)]).tolist()
    doc_ids = np.concatenate(doc_ids)
    lengths = np.concatenate(lengths)
    target_chains = lengths.sum() // (sequence_tokens * _SEQUENCES_PER_CHAIN)
    n_chains = max(
        min(target_chains, len(lengths) // _SEQUENCES_PER_CHAIN), len(shards)
    )
    index = CorpusIndex(indexed_df, dict(zip(shards, offsets)))
    chains, positions = retrieval_places(
        index, lengths, doc_ids, sequence_tokens, n_chains
    )
    placements = [
        to_blob(chains[shard_slice], positions[shard_slice])
        for shard_slice in map(slice, offsets, offsets[1:])
    ]
    table = pa.table({"shard": shards, "places": placements})
    return fresh_table(indexed_df.sparkSession.createDataFrame(table))


def _find_skewed_ids(sizes_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Return the duplicated ids whose rows together exceed the shard size."""
    is_skewed = ((F.count("*") > 1) & (F.sum("size") > shard_bytes)).alias("scattered")
    flagged_df = sizes_df.groupBy("doc_id").agg(is_skewed)
    return fresh_table(flagged_df.where("scattered").select("doc_id"))


def _with_first_copy(texts_df: DataFrame, skewed_ids_df: DataFrame) -> DataFrame:
    """Add ``first_copy``, the starting copy number for rows with the same id within a shard.

    It is 0 except for skewed ids, where each row gets a distinct number.
    """
    if skewed_ids_df.isEmpty():
        return texts_df.withColumn("first_copy", F.lit(0).cast("long"))
    skewed_df, regular_df = split_by_id(texts_df, skewed_ids_df)
    counts_df = fresh_table(skewed_df.groupBy("doc_id", "text").count())
    cumulative_df = add_running_total(
        counts_df, [F.sha2("text", 256)], F.col("count"), "end", within=["doc_id"]
    )
    numbered_df = expand_range(
        cumulative_df, F.col("end") - F.col("count"), F.col("end") - 1, "first_copy"
    )
    return regular_df.withColumn("first_copy", F.lit(0)).unionByName(
        numbered_df.drop("count", "end")
    )


@dataclass(frozen=True)
class _Packer:
    """Executor-side packing steps, with their shared settings and corpus statistics."""

    tokenizer: Broadcast
    end_id: int
    query_terms: int | None
    n_shards: int
    n_documents: int
    mean_bytes: float

    @returning_memory
    def split(self, rows: pa.Table) -> pa.Table:
        """Dictionary-encode a shard's words and build lookup requests for the distinct ones.

        All words of a term are routed to the same receiver, and only one of them carries the
        number of distinct document ids that contain the term.
        """
        docs = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "first_copy", "text")]
        )
        shard = docs["shard"][0].as_py()
        doc_ids = docs["doc_id"].to_numpy()
        words = WordSpans.between_spaces(docs["text"].combine_chunks())
        (codes, vocabulary), offsets = words.numbered(), words.offsets
        del words
        word_to_term, term_keys = pd.factorize(_normalize_terms(vocabulary))
        doc_ordinals = np.repeat(
            np.cumsum(run_start_mask(doc_ids), dtype=np.int32), np.diff(offsets)
        )
        term_to_word = np.empty(len(term_keys), np.intp)
        term_to_word[word_to_term] = np.arange(len(vocabulary))
        doc_freqs = np.zeros(len(vocabulary), np.int32)
        doc_freqs[term_to_word] = np.bincount(
            term_frequencies(doc_ordinals, word_to_term[codes])[0]
        )

        routes = mail.Routes.to(term_keys[word_to_term] % self.n_shards)
        packed_words = pack_words(vocabulary.take(routes.order), routes.offsets)
        packed_words = (np.frombuffer(buffer, np.uint8) for buffer in packed_words)
        payloads = map(to_blob, packed_words, routes.parts(_downcast(doc_freqs)))
        requests = mail.build_messages(
            shard, routes.receivers, payloads
        ).to_struct_array()
        copy_numbers = _assign_copy_numbers(doc_ids, docs["first_copy"].to_numpy())
        row = mail.shard_row(
            shard=shard,
            outline=to_blob(
                doc_ids,
                copy_numbers,
                pc.binary_length(docs["text"]).to_numpy(),
                offsets,
            ),
            codes=pack_numbers(
                routes.restored(np.arange(len(vocabulary))).take(codes)[None]
            ),
        )
        request_offsets = np.array([0, len(requests)])
        return pa.table(
            row.append_column("questions", to_list_array(request_offsets, requests))
        )

    @returning_memory
    def answer(self, inbox: mail.Inbox) -> pa.RecordBatch:
        """Reply with each requested word's term number, document frequency and token ids."""
        packed_words, doc_freqs = zip(*map(from_blob, inbox.letters))
        words, offsets = unpack_words(*map(bytes, packed_words))
        words = words.dictionary_encode()
        codes = words.indices.to_numpy()
        terms = pd.factorize(_normalize_terms(words.dictionary))[0][codes]
        doc_freqs = np.bincount(terms, np.concatenate(doc_freqs)).astype(np.int64)
        token_ids, token_counts = encode_words(self.tokenizer.value, words.dictionary)
        release_unused_memory()
        token_ids, token_counts = gathered(_downcast(token_ids), token_counts, codes)
        word_fields = (
            np.split(_downcast(values), offsets[1:-1])
            for values in (terms, doc_freqs[terms], token_counts)
        )
        return inbox.reply(
            map(
                to_blob,
                *word_fields,
                np.split(token_ids, lengths_to_offsets(token_counts)[offsets[1:-1]]),
            )
        )

    @returning_memory
    def store(self, shard: mail.Shard, inbox: mail.Inbox) -> pa.RecordBatch:
        """Build a shard's row with its document lengths, per-word token ids and BM25 index."""
        doc_ids, copy_numbers, text_bytes, offsets = from_blob(shard["outline"])
        codes = unpack_numbers(shard["codes"])[0]
        responses = [*map(from_blob, inbox.letters)]
        terms, doc_freqs, token_counts, token_ids = map(
            np.concatenate, zip(np.empty((4, 0), int), *responses)
        )
        terms = terms * self.n_shards + np.repeat(
            inbox.senders, [len(response[0]) for response in responses]
        )
        clear_tokenizer_cache()
        release_unused_memory()
        lengths = np.diff(lengths_to_offsets(token_counts.take(codes))[offsets]) + 1

        # Terms that occur in only one document cannot match a neighbour, so they are not indexed.
        is_shared = doc_freqs > 1
        word_to_term = np.full(len(terms), -1, np.int32)
        term_ids, word_to_term[is_shared] = np.unique(
            terms[is_shared], return_inverse=True
        )
        idf = np.empty(len(term_ids))
        idf[word_to_term[is_shared]] = inverse_document_frequency(
            doc_freqs[is_shared], self.n_documents
        )
        doc_indices = np.repeat(
            np.arange(len(doc_ids), dtype=np.int32), np.diff(offsets)
        )
        term_indices = word_to_term.take(codes)
        relative_lengths = (text_bytes + _ROW_BYTES) / self.mean_bytes
        doc_indices = doc_indices[term_indices >= 0]
        term_indices = term_indices[term_indices >= 0]
        index = Bm25Index.build(
            doc_indices, term_indices, idf, relative_lengths, self.query_terms or 1
        )

        # Documents whose rarest terms overlap are likely to share the largest term id among them.
        subjects = np.full(len(doc_ids), -1)
        query_term_indices = (
            lengths_to_offsets(index.n_holding).searchsorted(index.queries, "right") - 1
        )
        np.maximum.at(
            subjects, index.holders[index.queries], term_ids[query_term_indices]
        )
        return mail.shard_row(
            shard=shard["shard"],
            outline=to_blob(doc_ids, copy_numbers, lengths, subjects, offsets),
            codes=shard["codes"],
            # The end-of-document marker is stored as an extra word with a single token id.
            lexicon=to_blob(
                _downcast(np.append(token_ids, self.end_id)),
                _downcast(np.append(token_counts, 1)),
            ),
            index=to_blob(doc_ids, term_ids, *index),
        )


def _assign_copy_numbers(doc_ids: np.ndarray, first_copies: np.ndarray) -> np.ndarray:
    """Return each document's copy number among all rows with the same id."""
    group_starts = np.flatnonzero(run_start_mask(doc_ids, first_copies))
    return ranges(
        first_copies[group_starts], np.diff(group_starts, append=len(doc_ids))
    )


def _build_document_rows(sequence_tokens: int, shard: mail.Shard) -> pa.RecordBatch:
    """Return one row per document in a shard.

    Sequences filled entirely by one document get ids that follow the shard's document keys.
    """
    doc_ids, copy_numbers, lengths, subjects, _ = from_blob(shard["outline"])
    doc_keys = (shard["shard"] << POSITION_BITS) + np.arange(len(doc_ids))
    first_sequence_ids = (
        doc_keys[-1] + 1 + lengths_to_offsets(lengths // sequence_tokens)[:-1]
    )
    columns = [doc_keys, doc_ids, copy_numbers, lengths, subjects, first_sequence_ids]
    return pa.record_batch(columns, _DOCUMENTS_SCHEMA.split()[::2])


@returning_memory
def _slice_token_ids(shard: pa.Table, pieces: pa.Table) -> pa.Table:
    """Attach token ids to each piece of a shard's documents."""
    (shard,), pieces = shard.to_pylist(), pieces.sort_by("start").sort_by("doc")
    doc_ids, copy_numbers, lengths, _, offsets = from_blob(shard["outline"])
    token_ids, token_counts = from_blob(shard["lexicon"])
    word_codes = np.insert(
        unpack_numbers(shard["codes"])[0], offsets[1:], len(token_counts) - 1
    )
    token_offsets = lengths_to_offsets(token_counts)
    chunks = np.array_split(word_codes, len(word_codes) // _SLICE_WORDS + 1)
    token_stream = np.concatenate(
        [
            token_ids[ranges(token_offsets.take(chunk), token_counts.take(chunk))]
            for chunk in chunks
        ]
    )
    byte_offsets = 4 * lengths_to_offsets(pieces["length"].to_numpy())
    buffers = [
        None,
        *map(pa.py_buffer, [byte_offsets.astype("<i4"), token_stream.astype("<u4")]),
    ]
    doc_indices = pieces["doc"].to_numpy() - (shard["shard"] << POSITION_BITS)
    columns = dict(zip(pieces.column_names, pieces.columns, strict=True)) | {
        "doc_id": doc_ids[doc_indices],
        "copy": copy_numbers[doc_indices],
        "doc_tokens": lengths[doc_indices],
        "ids": pa.Array.from_buffers(pa.binary(), len(pieces), buffers),
    }
    return pa.table({name: columns[name] for name in _PIECES_SCHEMA.split()[::2]})


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _normalize_terms(words: pa.Array) -> np.ndarray:
    """Map words to search term keys, ignoring case and surrounding punctuation."""
    return WordSpans.whole(
        pc.ascii_trim(pc.utf8_lower(words), string.punctuation)
    ).names()
