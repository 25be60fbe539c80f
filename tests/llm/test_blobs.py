"""Round-trip serialization tests for short and long binary blobs."""

import numpy as np
import pyarrow as pa
import pytest

from lexigraph.llm import blobs
from lexigraph.llm.grams import count_ngrams, pack_grams, unpack_grams

pytestmark = pytest.mark.parametrize("length", [0, 1, 31, 32, 42, 43, 128, 5_000])


def test_arrays_round_trip(length):
    numbers = np.random.default_rng(0).normal(size=length) * 100
    arrays = [numbers, numbers > 0, numbers.astype(np.int16)[::2]]
    for restored, array in zip(
        blobs.from_blob(blobs.to_blob(*arrays)), arrays, strict=True
    ):
        assert restored.dtype == array.dtype and (restored == array).all()


@pytest.mark.parametrize("limit", [1, 9, 2**20, 2**62])
def test_numbers_and_ngram_counts_round_trip(length, limit):
    numbers = np.random.default_rng(0).integers(0, limit, (3, length))
    assert np.array_equal(blobs.unpack_numbers(blobs.pack_numbers(numbers)), numbers)
    expected = np.vstack(np.unique(numbers, axis=1, return_counts=True))
    assert np.array_equal(unpack_grams(pack_grams(count_ngrams(numbers))), expected)


def test_words_round_trip(length):
    words = [f"é\0{n}" for n in range(length)]
    offsets = [0, 0, length // 2, length]
    packed = blobs.pack_words(pa.array(words, pa.string()), offsets)
    restored_words, restored_offsets = blobs.unpack_words(*packed)
    assert (restored_words.to_pylist(), restored_offsets.tolist()) == (words, offsets)
