"""Encode texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Neither tokenizer merges a space with the visible character before it. Texts are therefore split
into chunks at those spaces, and each task caches the tokenization of every distinct chunk.
"""

import itertools
import os
import re
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexigraph.llm.arrays import to_list_array, lengths_to_offsets
from lexigraph.llm.tokenizing import gathered

DEFAULT_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_REMEMBERED_BYTES = 8 * 1024 * 1024
_CHUNKS_PER_BATCH = 2048
_SPACE = 0x20

# Matches a space after visible ASCII or a character in U+00C0-U+07FF, none of which is whitespace.
_CHUNK_BOUNDARY = re.compile(rb"(?:[!-~]|[\xC3-\xDF][\x80-\xBF]) ")

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class EncodedBatch(NamedTuple):
    """The concatenated token ids of a batch of strings, and the token count of each string."""

    ids: np.ndarray
    n_ids: np.ndarray


def read_tokenizer_files(a_path: str | None, b_path: str | None) -> tuple[bytes, bytes]:
    """Read both tokenizer files, defaulting to ``DEFAULT_FILES`` in TOKENIZER_DIR."""
    return tuple(
        Path(path or Path(os.environ["TOKENIZER_DIR"], default)).read_bytes()
        for path, default in zip((a_path, b_path), DEFAULT_FILES, strict=True)
    )


class TokenizerPair:
    """Tokenizers A and B. For each one, ``spellings`` maps token ids to their bytes."""

    def __init__(self, a_file: bytes, b_file: bytes) -> None:
        # Disable tokenizer parallelism, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_buffer(a_file)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=b_file)
        token_bytes = _get_byte_level_token_bytes(
            self._a
        ), _get_sentencepiece_token_bytes(self._b)
        if any(map(_CHUNK_BOUNDARY.search, itertools.chain(*token_bytes))):
            raise ValueError(
                "a token spans words, so texts cannot be tokenized word by word"
            )
        self.spellings = [pa.array(side, pa.binary()) for side in token_bytes]
        self._forget()

    def encode(self, texts: pa.Array) -> list[EncodedBatch]:
        """Return A's and B's ids. A text gets none if it is empty or either round trip fails."""
        chunks, offsets = _chunks(texts)
        chunks = chunks.dictionary_encode()
        indices = self._numbers_of(chunks.dictionary).take(chunks.indices.to_numpy())
        n_chunks = np.diff(offsets)
        is_lossless = (
            np.diff(lengths_to_offsets(self._is_spelt.take(indices))[offsets])
            == n_chunks
        )
        indices, offsets = indices[
            np.repeat(is_lossless, n_chunks)
        ], lengths_to_offsets(n_chunks * is_lossless)
        encodings = (gathered(*cached, indices) for cached in self._sides)
        return [
            EncodedBatch(ids, np.diff(lengths_to_offsets(n_ids)[offsets]))
            for ids, n_ids in encodings
        ]

    def _forget(self) -> None:
        self._known, self._is_spelt = pa.array([], pa.binary()), np.empty(0, bool)
        self._sides = [EncodedBatch(np.empty(0, np.int32), np.empty(0, np.int32))] * 2

    def _numbers_of(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, tokenizing and caching any misses."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        indices = np.array(pc.index_in(distinct_chunks, self._known).fill_null(-1))
        misses = distinct_chunks.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(misses))
        encodings = self._tokenized(misses)
        is_lossless_a, is_lossless_b = (
            pc.equal(
                pc.binary_join(
                    to_list_array(lengths_to_offsets(n_ids), token_bytes.take(ids)), b""
                ),
                misses,
            )
            for (ids, n_ids), token_bytes in zip(encodings, self.spellings, strict=True)
        )
        self._known = pa.concat_arrays([self._known, misses])
        self._is_spelt = np.append(
            self._is_spelt, np.asarray(pc.and_(is_lossless_a, is_lossless_b))
        )
        self._sides = [*map(_concat_encoded, zip(self._sides, encodings, strict=True))]
        return indices

    def _tokenized(self, chunks: pa.Array) -> list[EncodedBatch]:
        a_batches = [_flatten_ids([])]
        b_batches = [_flatten_ids([])]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = chunks.slice(start, _CHUNKS_PER_BATCH).to_numpy(
                zero_copy_only=False
            )
            batch = [chunk.decode(errors="replace") for chunk in batch]
            encodings = self._a.encode_batch_fast(batch, add_special_tokens=False)
            a_batches.append(_flatten_ids([encoding.ids for encoding in encodings]))
            # Strip the leading space, since SentencePiece adds its own.
            b_batches.append(
                _flatten_ids(
                    self._b.encode([chunk[1:] for chunk in batch], num_threads=1)
                )
            )
        return [_concat_encoded(a_batches), _concat_encoded(b_batches)]


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each text and split it into chunks that each start with a space.

    Return the chunks and each text's offset into them.
    """
    prefixed = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
    _, text_offsets, buffer = prefixed.buffers()
    text_offsets = np.frombuffer(text_offsets, np.int32, len(prefixed) + 1)
    data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data - 0x21 <= 0x7E - 0x21
    is_boundary[2:] |= data[:-1] - 0xC3 <= 0xDF - 0xC3
    is_boundary[:-1] &= data == _SPACE
    # Keep a trailing space in the previous chunk: B emits no tokens for the empty remainder.
    is_boundary[text_offsets[1:] - 1], is_boundary[text_offsets] = False, True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(chunk_offsets) - 1, [None, pa.py_buffer(chunk_offsets), buffer]
    )
    return chunks, chunk_offsets.searchsorted(text_offsets)


def _flatten_ids(id_lists: list[list[int]]) -> EncodedBatch:
    ids = np.fromiter(itertools.chain.from_iterable(id_lists), np.int32)
    return EncodedBatch(ids, np.fromiter(map(len, id_lists), np.int32))


def _concat_encoded(parts: Sequence[EncodedBatch]) -> EncodedBatch:
    return EncodedBatch(*map(np.concatenate, zip(*parts, strict=True)))


def _get_byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_latin1 = dict(enumerate(unprintable, start=256))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [token.translate(to_latin1).encode("latin-1", "replace") for token in tokens]


def _get_sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = model.id_to_piece([*range(model.get_piece_size())])
    return [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in enumerate(pieces)
    ]
