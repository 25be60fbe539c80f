"""Tokenize word by word, so that each distinct word in a corpus is tokenized only once.

A tokenizer spends most of its time on normalization and pre-tokenization. Plain words (Latin
letters plus optional trailing punctuation) take a fast path: they are normalized with a lookup
table and passed directly to the tokenizer's model.
"""

import itertools
import json
import os
import re
import string
from array import array
from functools import lru_cache
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lexigraph.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    stable_argsort,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Words are batched into lines of about this size. Per-word calls and long lines are both slower.
_LINE_CHARS = 512
_STRINGS_PER_BATCH = 128

# The cased letters of Latin-1. None of them combines with an adjacent character.
_LETTERS = "".join(
    char for char in map(chr, range(256)) if char.lower() != char.upper()
)
# ASCII punctuation, excluding characters that start a contraction or a special token.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<[")
_PLAIN_WORD = f"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition, defaulting to ``DEFAULT_TOKENIZER`` in TOKENIZER_DIR.

    The tokenizer must discard whitespace, so that a text's ids are its words' ids concatenated.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text("utf-8")
    # Only the normalizer and pre-tokenizer matter here, so skip loading the vocab on the driver.
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    pipeline = Tokenizer.from_str(json.dumps(json.loads(definition) | empty_model))

    def pre_tokenize(text: str) -> list[str]:
        text = (
            text
            if pipeline.normalizer is None
            else pipeline.normalizer.normalize_str(text)
        )
        return [piece for piece, _ in pipeline.pre_tokenizer.pre_tokenize_str(text)]

    probe = " Two  words,\nthen\tmore. "
    if pipeline.pre_tokenizer is None or pre_tokenize(probe) != sum(
        map(pre_tokenize, probe.split()), []
    ):
        raise ValueError(
            "the tokenizer keeps white space, so it cannot be applied word by word"
        )
    return definition


def encode_words(definition: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words, and the token count of each word."""
    tokenizer, supports_fast_path = _load_tokenizer(definition)
    if not supports_fast_path:
        return _encode_lines(tokenizer, words)
    is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
    other_encoded = _encode_lines(tokenizer, words.filter(~is_plain))
    plain_encoded = _encode_plain(tokenizer, words.filter(is_plain))
    ids, n_ids = map(np.concatenate, zip(other_encoded, plain_encoded, strict=True))
    return gathered(ids, n_ids, stable_argsort(stable_argsort(is_plain)))


def gathered(
    ids: np.ndarray, n_ids: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the ids and token counts of the words at ``indices`` from ``encode_words`` output."""
    return (
        ids[ranges(lengths_to_offsets(n_ids)[indices], n_ids[indices])],
        n_ids[indices],
    )


def clear_tokenizer_cache() -> None:
    """Free the tokenizer that ``encode_words`` caches in this process."""
    _load_tokenizer.cache_clear()


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, bool]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, _supports_plain_word_fast_path(tokenizer)


def _supports_plain_word_fast_path(tokenizer: Tokenizer) -> bool:
    """Check that plain words reach the model as individually normalized letters, then punctuation."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    has_only_plain_chars = re.compile(
        f"[{_LETTERS}{re.escape(_PUNCTUATION)}]+"
    ).fullmatch
    if tokenizer.pre_tokenizer is None or any(map(has_only_plain_chars, added_tokens)):
        return False
    bare_words = ("a", "Two", "camelCase", _LETTERS)
    probes = pa.array(
        [
            word + suffix
            for word in bare_words
            for suffix in ("", "...", _PUNCTUATION, *_PUNCTUATION)
        ]
    )
    actual = _encode_plain(tokenizer, probes)
    expected = _encode_lines(tokenizer, probes)
    return all(map(np.array_equal, actual, expected))


def _encode_plain(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    bare_words = _normalize_letters(tokenizer, pc.ascii_rtrim(words, _PUNCTUATION))
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    pieces = pa.concat_arrays([bare_words, punctuation]).dictionary_encode()
    ids, n_ids = array("i"), array("q")
    for start in range(0, len(pieces.dictionary), _STRINGS_PER_BATCH):
        strings = pieces.dictionary.slice(start, _STRINGS_PER_BATCH).to_numpy(
            zero_copy_only=False
        )
        tokens = [*map(tokenizer.model.tokenize, strings)]
        ids.fromlist([*map(attrgetter("id"), itertools.chain(*tokens))])
        n_ids.fromlist([*map(len, tokens)])
    interleaved_indices = pieces.indices.to_numpy().reshape(2, len(words)).T.ravel()
    ids, n_ids = gathered(np.array(ids, np.int32), np.array(n_ids), interleaved_indices)
    return ids, n_ids[::2] + n_ids[1::2]


def _normalize_letters(tokenizer: Tokenizer, bare_words: pa.Array) -> pa.Array:
    """Replace each letter with the result of normalizing and pre-tokenizing it in isolation."""
    normalize = (
        str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    lookup = [b" "] * 256
    for letter in _LETTERS:
        lookup[ord(letter)] = "".join(
            piece for piece, _ in pre_tokenize(normalize(letter))
        ).encode()
    line = pc.binary_join(
        to_list_array(np.array([0, len(bare_words)]), bare_words), " "
    )[0].as_py()
    padded = np.array(lookup)[np.frombuffer(line.encode("latin-1"), np.uint8)]
    normalized = pa.array([padded.tobytes().translate(None, b"\0")], pa.string())
    return pc.split_pattern(normalized, " ").values[: len(bare_words)]


def _encode_lines(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    line_starts = np.flatnonzero(run_start_mask(word_offsets[:-1] // _LINE_CHARS))
    lines = pc.binary_join(
        to_list_array(np.append(line_starts, len(words)), words), " "
    )
    ids, token_offsets = array("i"), array("q")
    for line, line_offset in zip(
        lines.to_pylist(), word_offsets[line_starts].tolist(), strict=True
    ):
        encoded = tokenizer.encode(line, add_special_tokens=False)
        ids.fromlist(encoded.ids)
        token_offsets.fromlist([line_offset + start for start, _ in encoded.offsets])
    return np.array(ids, np.int32), np.diff(
        np.searchsorted(token_offsets, word_offsets)
    )
