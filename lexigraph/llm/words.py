"""Vectorized tokenization of text batches, without allocating a Python object per word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lexigraph.llm.arrays import lengths_to_offsets, ranges, mix64

_CHUNK_BYTES = 8
_SPACES = int.from_bytes(b" " * _CHUNK_BYTES)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words in ``data``. Text ``n`` has words ``offsets[n]:offsets[n + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Split the texts on ASCII whitespace."""
        data, text_offsets = _to_padded_bytes(texts)
        return cls._of(data, text_offsets, (data != 0x20) & (data - 0x09 > 0x0D - 0x09))

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Lowercase the texts and split them on whitespace and punctuation."""
        normalized = pc.replace_substring_regex(
            texts, r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", " "
        )
        data, text_offsets = _to_padded_bytes(pc.utf8_lower(normalized))
        word_mask = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        return cls._of(data, text_offsets, word_mask)

    @classmethod
    def whole(cls, texts: pa.Array) -> Self:
        """Treat each text as a single word."""
        data, text_offsets = _to_padded_bytes(texts)
        return cls(
            data,
            text_offsets[:-1],
            np.diff(text_offsets) - _CHUNK_BYTES,
            np.arange(len(text_offsets)),
        )

    @classmethod
    def _of(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> Self:
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each word's full contents, deterministic across tasks."""
        hashes = mix64(self._chunks(self.starts, self.lengths)) + self.lengths.view(
            np.uint64
        )
        long_idx = np.flatnonzero(self.lengths > _CHUNK_BYTES)
        n_tail_chunks = (self.lengths[long_idx] - 1) // _CHUNK_BYTES
        word_idx = np.repeat(long_idx, n_tail_chunks)
        offset = _CHUNK_BYTES * ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_hashes = mix64(
            self._chunks(
                self.starts[word_idx] + offset, self.lengths[word_idx] - offset
            )
        )
        tail_hashes = mix64(tail_hashes + offset.view(np.uint64))
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning a code per word and the distinct words.

        Most words fit in one chunk. Words contain no spaces, so the space-padded chunk is an exact
        key, and integers are much faster to factorize than strings.
        """
        is_short = self.lengths <= _CHUNK_BYTES
        codes = np.empty(len(is_short), np.int32)
        codes[is_short], uniques = pd.factorize(
            self._chunks(self.starts, self.lengths, _SPACES)[is_short],
            size_hint=len(is_short) // 8,
        )
        unique_idx = np.empty(len(uniques), np.int64)
        unique_idx[codes[is_short]] = np.flatnonzero(is_short)
        long_words = self._strings(np.flatnonzero(~is_short)).dictionary_encode()
        codes[~is_short] = len(uniques) + long_words.indices.to_numpy()
        return codes, pa.concat_arrays(
            [self._strings(unique_idx), long_words.dictionary]
        )

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most eight) of each word as a little-endian integer."""
        lengths = np.minimum(self.lengths, n_bytes)
        return self._chunks(self.starts, lengths) >> (
            8 * (_CHUNK_BYTES - lengths)
        ).view(np.uint64)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``mask`` with single spaces."""
        starts = self.starts[mask]
        lengths = self.lengths[mask]
        deltas = np.zeros(len(self.data), np.int8)
        deltas[starts], deltas[starts + lengths] = 1, -1
        data = self.data[np.cumsum(deltas, dtype=np.int8).view(bool)]
        word_offsets = lengths_to_offsets(lengths).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        list_offsets = pa.array(lengths_to_offsets(mask)[self.offsets], pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(list_offsets, words), " ")

    def passages(self, first_idx: np.ndarray, n_words: np.ndarray) -> pa.Array:
        """Return the text spanning ``n_words`` consecutive words from each ``first_idx``."""
        starts = self.starts[first_idx]
        last_idx = first_idx + n_words - 1
        lengths = self.starts[last_idx] + self.lengths[last_idx] - starts
        buffers = lengths_to_offsets(lengths).astype(np.int32), self.data.take(
            ranges(starts, lengths)
        )
        return pa.StringArray.from_buffers(len(starts), *map(pa.py_buffer, buffers))

    def _strings(self, indices: np.ndarray) -> pa.Array:
        boundaries = np.zeros(2 * len(self.starts) + 1, np.int32)
        boundaries[1::2], boundaries[2::2] = self.starts, self.starts + self.lengths
        buffers = pa.py_buffer(boundaries), pa.py_buffer(self.data)
        gaps_and_words = pa.StringArray.from_buffers(len(boundaries) - 1, *buffers)
        return gaps_and_words.take(2 * indices + 1)

    def _chunks(
        self, starts: np.ndarray, lengths: np.ndarray, xor_mask: int = 0
    ) -> np.ndarray:
        """Pack up to eight bytes from each start, XORed with ``xor_mask``, into a uint64."""
        windows = np.ndarray(
            max(len(self.data) - _CHUNK_BYTES + 1, 0), "<u8", self.data, 0, (1,)
        )
        chunks = windows[starts]
        chunks ^= xor_mask
        chunks <<= 8 * (
            _CHUNK_BYTES - np.minimum(lengths, _CHUNK_BYTES).astype(np.uint8)
        )
        return chunks


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with one chunk of spaces and return the byte buffer and text offsets."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()), "", " " * _CHUNK_BYTES
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets
