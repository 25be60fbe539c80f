"""Token alignment between two tokenizers, as needed for cross-tokenizer model distillation.

An A token and a B token are linked if their byte spans overlap. Shared token boundaries split a
text into groups. The corpus is tokenized once and materialized. A first pass over the stored ids
computes the document frequency of each linked id pair, and a second scores every document's links
by those frequencies. Counts are pre-aggregated within each task before they are shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.arrays import lengths_to_offsets, run_start_mask, slices
from lexigraph.llm.documents import select_texts_with_id
from lexigraph.llm.lockstep import TokenBatch, merge
from lexigraph.llm.tokenizer_pairs import (
    EncodedBatch,
    TokenizerPair,
    read_tokenizer_files,
)
from lexigraph.plans import skew
from lexigraph.plans.lineage import fresh_table

_TEXT_BYTES = 4 * 1024 * 1024
_MERGED_BYTES = 1024 * 1024
_PAIR_BYTES = 17
_ID_BITS = 20

_TOKENS_SCHEMA = "doc_id long, a_ids binary, b_ids binary"
_LINKS_SCHEMA = "row long, a_id int, b_id int, n_links long"
_GROUPS_SCHEMA = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_LINK_SCORE_COLUMNS = ("n_best", "count_sum")

# Separator after an id in ``groups``: within a side, end of A side, end of group, end of document.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class TokenizedCorpus:
    """A materialized ``(doc_id, a_ids, b_ids, row)`` table and the byte length of every token.

    Ids are unsigned little-endian integers: 16-bit if the vocabulary fits, otherwise 32-bit.
    """

    tokens: DataFrame
    id_bytes: tuple[np.ndarray, np.ndarray]

    def links(self) -> DataFrame:
        """Return ``(row, a_id, b_id, n_links)``, the link count per document and id pair."""
        return self._merged(partial(map, _AlignedBatch.links), _LINKS_SCHEMA)

    def pair_counts(self) -> DataFrame:
        """Return a materialized ``(a_id, b_id, n_documents, is_best)`` table.

        ``is_best`` flags the most frequent pairs of each A id.
        """
        partial_counts = self._merged(
            partial(map, _AlignedBatch.pairs), "a_id int, b_id int, n_documents long"
        )
        counts = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("n_documents").alias("n_documents")
        )
        # Window partitions are bounded: an A id has at most one row per B id.
        max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
        return fresh_table(
            counts.withColumn("is_best", F.col("n_documents") == max_count)
        )

    def alignments(self, counts: DataFrame | None = None) -> DataFrame:
        """Return ``(doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum)`` per document.

        ``groups`` is formatted as ``a1,a2|b1;a3|b2,b3``. ``n_best`` counts the links that are best
        pairs, and ``count_sum`` sums the document frequencies of all links. Both use ``counts``,
        which defaults to this corpus's ``pair_counts``; missing pairs count as 0. A document with
        no tokens gets zeros and an empty ``groups``.
        """
        counts = self.pair_counts() if counts is None else counts
        if counts.count() * _PAIR_BYTES <= skew.BROADCAST_BYTES:
            broadcast_counts = counts.sparkSession.sparkContext.broadcast(
                counts.toArrow()
            )
            schema = ", ".join(
                [_GROUPS_SCHEMA, *(f"{name} long" for name in _LINK_SCORE_COLUMNS)]
            )
            return self._merged(
                partial(_summarize_alignments, broadcast_counts), schema
            ).drop("row")
        key_counts = counts.select("a_id", "b_id", F.col("n_documents").alias("count"))
        scores = (
            skew.salted_join(self.links(), counts, ["a_id", "b_id"], sizes=key_counts)
            .groupBy("row")
            .agg(
                F.sum(F.when(F.col("is_best"), F.col("n_links"))).alias("n_best"),
                F.sum(F.col("n_links") * F.col("n_documents")).alias("count_sum"),
            )
        )
        groups = self._merged(partial(_summarize_alignments, None), _GROUPS_SCHEMA)
        return (
            groups.join(scores, "row", "left")
            .fillna(0, _LINK_SCORE_COLUMNS)
            .drop("row")
        )

    def _merged(
        self, transform: Callable[..., Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        id_bytes = self.id_bytes

        def align_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return transform(
                _AlignedBatch(batch[row_slice], id_bytes)
                for batch in batches
                for row_slice in slices(
                    pc.binary_length(batch["a_ids"]).to_numpy() + 1, _MERGED_BYTES
                )
            )

        return self.tokens.mapInArrow(align_partition, schema)


def tokenize_with_both(
    docs: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> TokenizedCorpus:
    """Encode each text with a byte-level ``tokenizers`` file and a SentencePiece model.

    A space is prepended to each text, and special token strings are treated as plain text. A text
    gets no tokens if it is null or empty, or if either tokenization fails to round-trip to its
    bytes. Rows are not deduplicated, so a duplicate is reported and counted each time; rows with a
    null id are dropped. Other columns are ignored, and empty input gives empty results. Text length
    is limited only by memory: a task needs 60 bytes per byte of text.
    """
    files = read_tokenizer_files(a_path, b_path)
    id_bytes = tuple(
        pc.binary_length(side).to_numpy() for side in TokenizerPair(*files).spellings
    )
    if max(map(len, id_bytes)) > 1 << _ID_BITS:
        raise ValueError(f"a vocabulary may have at most {1 << _ID_BITS} ids")
    broadcast_files = docs.sparkSession.sparkContext.broadcast(files)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(*broadcast_files.value)
        for batch in batches:
            for row_slice in slices(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES
            ):
                a_ids, b_ids = map(
                    _to_binary_array,
                    tokenizers.encode(batch["text"][row_slice]),
                    tokenizers.spellings,
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "a": a_ids, "b": b_ids}
                )

    tokens = select_texts_with_id(docs).mapInArrow(encode, _TOKENS_SCHEMA)
    materialized = fresh_table(
        tokens.withColumn("row", F.monotonically_increasing_id())
    )
    return TokenizedCorpus(materialized, id_bytes)


class _AlignedBatch:
    """A batch of tokenized documents and the links between their A and B tokens."""

    def __init__(
        self, docs: pa.RecordBatch, id_bytes: tuple[np.ndarray, np.ndarray]
    ) -> None:
        self.docs = docs
        self.n_ids = max(map(len, id_bytes))
        self.a, self.b = map(_decode_side, (docs["a_ids"], docs["b_ids"]), id_bytes)
        links = merge(self.a, self.b)
        group_ends = np.flatnonzero(links.is_cut)
        self.a_cuts = np.sort(links.a.take(group_ends))
        self.b_cuts = np.sort(links.b.take(group_ends))
        doc_prefix = np.repeat(
            np.arange(len(docs)) << _ID_BITS, np.diff(self.a.offsets)
        )
        keys = (doc_prefix | self.a.ids).take(links.a) << _ID_BITS | self.b.ids.take(
            links.b
        )
        keys, self.n_links = _count_keys(keys)
        self.document = keys >> 2 * _ID_BITS
        self.pair = keys & ((1 << 2 * _ID_BITS) - 1)

    def links(self) -> pa.RecordBatch:
        """Return each document's distinct id pairs with their link counts."""
        row_column = {"row": self.docs["row"].take(self.document)}
        return pa.record_batch(
            row_column | _unpack_id_pair(self.pair) | {"n_links": self.n_links}
        )

    def pairs(self) -> pa.RecordBatch:
        """Return the batch's distinct id pairs with their document frequencies."""
        pair_keys, n_documents = _count_keys(self.pair)
        return pa.record_batch(
            _unpack_id_pair(pair_keys) | {"n_documents": n_documents}
        )

    def per_document(self, weights: np.ndarray | int) -> np.ndarray:
        """Sum ``weights``, a scalar or one value per ``pair`` entry, over each document's links."""
        doc_offsets = self.document.searchsorted(np.arange(len(self.docs) + 1))
        return np.diff(lengths_to_offsets(self.n_links * weights)[doc_offsets])

    def groups(self, id_strings: pa.Array) -> pa.Array:
        """Format each document's groups. ``id_strings`` holds every id-separator combination."""
        sizes = np.diff(
            np.column_stack([self.a_cuts, self.b_cuts]), axis=0, prepend=-1
        ).ravel()
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        tokens = np.empty(len(is_b), np.int32)
        tokens[np.flatnonzero(~is_b)], tokens[np.flatnonzero(is_b)] = (
            self.a.ids,
            self.b.ids,
        )
        tokens *= len(_SEPARATORS)
        side_ends = np.cumsum(sizes) - 1
        doc_offsets = self.a.offsets + self.b.offsets
        tokens[side_ends[0::2]] += 1
        tokens[side_ends[1::2]] += 2
        tokens[np.unique(doc_offsets)[1:] - 1] += 1
        _, offsets, data = id_strings.take(tokens).buffers()
        offsets = np.frombuffer(offsets, np.int32, len(tokens) + 1)[doc_offsets]
        return pa.StringArray.from_buffers(len(self.docs), pa.py_buffer(offsets), data)


def _summarize_alignments(
    counts: Broadcast | None, batches: Iterator[_AlignedBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's groups and, if ``counts`` is given, its link scores."""
    id_strings = None
    if counts is not None:
        a_id, b_id, *columns = (
            np.asarray(counts.value[name], np.int64)
            for name in ("a_id", "b_id", "is_best", "n_documents")
        )
        pair_index = pd.Index(a_id << _ID_BITS | b_id)
        scores = {
            name: np.append(values, 0)
            for name, values in zip(_LINK_SCORE_COLUMNS, columns)
        }
    for batch in batches:
        if id_strings is None:
            id_strings = pa.array(
                [
                    f"{token_id}{sep}"
                    for token_id in range(batch.n_ids)
                    for sep in _SEPARATORS
                ]
            )
        summary = {
            "row": batch.docs["row"],
            "doc_id": batch.docs["doc_id"],
            "n_a": np.diff(batch.a.offsets),
            "n_b": np.diff(batch.b.offsets),
            "n_groups": np.diff(batch.a_cuts.searchsorted(batch.a.offsets)),
            "n_links": batch.per_document(1),
            "groups": batch.groups(id_strings),
        }
        if counts is not None:
            indices = pair_index.get_indexer(batch.pair)
            summary |= {
                name: batch.per_document(values.take(indices))
                for name, values in scores.items()
            }
        yield pa.record_batch(summary)


def _get_id_dtype(n_ids: int) -> np.dtype:
    return np.dtype("<u2" if n_ids <= 2**16 else "<u4")


def _to_binary_array(encoded: EncodedBatch, spellings: pa.Array) -> pa.Array:
    ids = encoded.ids.astype(_get_id_dtype(len(spellings)))
    offsets = (lengths_to_offsets(encoded.n_ids) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(encoded.n_ids), buffers)


def _decode_side(column: pa.Array, id_bytes: np.ndarray) -> TokenBatch:
    ids = np.frombuffer(b"".join(column.to_pylist()), _get_id_dtype(len(id_bytes)))
    offsets = lengths_to_offsets(pc.binary_length(column).to_numpy()) // ids.itemsize
    return TokenBatch(ids, np.cumsum(id_bytes.take(ids), dtype=np.int32), offsets)


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys.take(run_starts), np.diff(run_starts, append=len(keys))


def _unpack_id_pair(pair_keys: np.ndarray) -> dict[str, np.ndarray]:
    a_id, b_id = np.divmod(pair_keys, 1 << _ID_BITS)
    return {"a_id": a_id.astype(np.int32), "b_id": b_id.astype(np.int32)}
