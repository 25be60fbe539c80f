"""Test fuzzy matching against an all-pairs comparison, and stemming against a reference trie."""

import random
from collections import Counter, defaultdict

import pytest

from lexigraph.operators.words.near_matches import find_fuzzy_word_matches
from lexigraph.operators.words.stems import find_common_stems, stems
from tests.frames import collect_by_key, create_string_df

LETTERS = "aabé～\U0001f600"


def is_one_edit_apart(word, other):
    shorter, longer = sorted((word, other), key=len)
    mismatch_index = next(
        (n for n, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    suffix_start = mismatch_index + (len(shorter) == len(longer))
    return word != other and shorter[suffix_start:] == longer[mismatch_index + 1 :]


def test_fuzzy_matches_equal_all_pairs_reference(spark, as_if_large):
    rng = random.Random(0)
    words_by_side = {
        side: ["".join(rng.choices(LETTERS, k=rng.randint(1, 5))) for _ in range(300)]
        for side in ("left", "right")
    }
    for length in (32, 33, 63, 64, 65, 66, 3_000):
        word = "".join(rng.choices(LETTERS, k=length))
        words_by_side["left"] += [word, "z" * length]
        words_by_side["right"] += [
            "x" + word[1:],
            word[:-1],
            f"{word[:32]}x{word[32:]}",
            f"x{word}x",
        ]
    words_by_side["right"] += ["z" * 3_001, "y" * 200_000]

    expected = {}
    counts = {side: Counter(words) for side, words in words_by_side.items()}
    for side, other_counts in zip(
        words_by_side, reversed(counts.values()), strict=True
    ):
        for word, word_count in counts[side].items():
            matches = [
                other for other in other_counts if is_one_edit_apart(word, other)
            ]
            if matches and word not in other_counts:
                best = min(
                    matches, key=lambda other: (-other_counts[other], other.encode())
                )
                expected[word] = (
                    side,
                    word_count,
                    len(matches),
                    best,
                    min(word_count, other_counts[best]),
                )
    corpora = (
        create_string_df(spark, "text", words) for words in words_by_side.values()
    )
    assert collect_by_key(find_fuzzy_word_matches(*corpora)) == expected


def test_words_sharing_a_blocking_key_are_counted_without_pairwise_join(spark):
    left, right = (
        create_string_df(spark, "text", map(chr, range(n, 0x9000, 2)))
        for n in (0x4000, 0x4001)
    )
    actual = collect_by_key(
        find_fuzzy_word_matches(left, right).groupBy("n_matches").count()
    )
    assert actual == {0x2800: 0x5000}


@pytest.mark.parametrize("min_chars", [1, 3])
def test_stems_match_reference_trie(spark, as_if_large, min_chars):
    rng = random.Random(min_chars)
    words = {"".join(rng.choices(LETTERS, k=rng.randint(1, 8))) for _ in range(600)}
    words |= {"w" * 3_000, "w" * 3_000 + "s", "v" * 5_000}
    successors = defaultdict(set)
    for word in words:
        for length in range(len(word) + 1):
            successors[word[:length]].add(word[length : length + 1])

    def reference_stem(word):
        variety = [
            len(successors[word[:length]]) for length in range(len(word) + 1)
        ] + [1]
        lengths = range(min_chars, len(word) + 1)
        peaks = [n for n in lengths if variety[n - 1] < variety[n] >= variety[n + 1]]
        return word[: max(peaks, default=None)]

    actual = collect_by_key(stems(create_string_df(spark, "word", words), min_chars))
    assert actual == {word: reference_stem(word) for word in words}


def test_finds_common_stems_without_shared_word_forms(spark):
    left = create_string_df(spark, "text", ["Walks, walked jumping lone", None])
    right = create_string_df(spark, "text", ["walking walk walk jumps jumped"])
    assert collect_by_key(find_common_stems(left, right)) == {
        "walk": (4, 2, 3, 2, 2),
        "jump": (3, 1, 2, 1, 1),
    }
