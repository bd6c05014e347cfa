"""The array code that runs inside tasks, against plain Python."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import reference_shingles
from tillhouse.llm import hyperminhash, simhash
from tillhouse.llm.arrays import Ragged, factorize_hashes, counts_to_offsets
from tillhouse.llm.language import codewords
from tillhouse.llm.linking import Banding
from tillhouse.llm.words import normalise_text, shingle_sets, split_words

PARTS = st.sampled_from(
    [
        b"a",
        b"A",
        b"b" * 7,
        b"c" * 31,
        "É".encode(),
        b"\x00",
        b"\xff",
        b"\x1c",
        b" ",
        b"\n",
        b"\v",
    ]
)
TEXTS = st.lists(st.lists(PARTS, max_size=30).map(b"".join), min_size=1, max_size=5)


def make_ragged_sets(*rows: np.ndarray) -> Ragged:
    return Ragged(
        np.concatenate(rows), counts_to_offsets([len(row) for row in rows])
    ).distinct()


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_words_and_shingles_hash_alike_exactly_if_they_are_equal(texts, width):
    words = split_words(texts)
    expected = [text.lower().split() for text in texts]
    flat = sum(expected, [])
    everything = np.arange(len(words.starts))
    assert [
        texts[text][start:end].lower()
        for text, start, end in zip(*words.locate(everything, everything))
    ] == flat
    assert (
        len(set(zip(flat, words.hashes.values)))
        == len(set(flat))
        == len(set(words.hashes.values))
    )
    sets = shingle_sets(words.hashes, width)
    expected_sets = [reference_shingles(row, width) for row in expected]
    assert list(sets.counts()) == list(map(len, expected_sets))
    assert len(set(sets.values)) == len(set().union(*expected_sets))


def test_folding_ignores_case_punctuation_and_broken_bytes():
    folded = normalise_text("«ÉTÉ»—Don't".encode() + b" \xff")
    assert folded.decode().split() == ["été", "don", "t", "\N{REPLACEMENT CHARACTER}"]


def test_distinct_hashes_also_orders_those_that_differ_only_in_their_last_bits():
    hashes = np.uint64([7, 2**63, 3, 7, 2**63 + 1, 0, 3])
    distinct, positions = factorize_hashes(hashes)
    assert list(distinct) == sorted(set(hashes)) and list(distinct[positions]) == list(
        hashes
    )


@pytest.mark.parametrize("size", [9, 90, 9000])
def test_sketches_estimate_and_collide_as_the_jaccard_index_says(size):
    random = np.random.default_rng(0)
    estimates = []
    agreements = []
    for _ in range(60):
        hashes = random.integers(2**64, size=size * 10 // 9, dtype=np.uint64)
        registers = hyperminhash.sketch(make_ragged_sets(hashes[:size], hashes[-size:]))
        estimates.append(
            hyperminhash.estimate_jaccard(
                registers[0], size, registers[1:], np.array([size])
            )[0]
        )
        agreements.append(np.equal(*hyperminhash.densify(registers)).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015) == np.mean(agreements)


def test_the_collision_correction_matches_what_disjoint_sets_do():
    hashes = np.random.default_rng(0).integers(2**64, size=(250, 3000), dtype=np.uint64)
    registers = hyperminhash.sketch(make_ragged_sets(*hashes))
    collisions = ((registers[:, None] == registers) & (registers > 0)).sum(axis=2)[
        np.triu_indices(250, 1)
    ]
    assert collisions.mean() == pytest.approx(
        hyperminhash.expected_collisions(3000, np.array([3000]))[0], rel=0.1
    )


def test_banding_is_as_selective_as_the_miss_rate_allows():
    assert (
        Banding.tuned(256, 0.8, 1e-5) == Banding(42, 6)
        and Banding(36, 7).miss_rate(0.8) > 1e-5
    )
    with pytest.raises(ValueError, match="miss rate"):
        Banding.tuned(4, 0.1, 1e-5)


@pytest.mark.parametrize("radius", [0, 5, 8])
def test_the_hamming_index_finds_exactly_the_fingerprints_within_its_radius(radius):
    random = np.random.default_rng(0)
    stored = random.integers(2**64, size=300, dtype=np.uint64)
    probes = np.repeat(stored, 10) ^ np.packbits(
        random.random((3000, 64)) < (radius + 0.5) / 64
    ).view(np.uint64)
    found = {
        pair
        for chunk in simhash.HammingIndex(stored, radius).neighbours(probes)
        for pair in zip(*chunk)
    }
    assert (
        found
        == set(zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ stored) <= radius)))
        != set()
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (7, 10), (120, 16)]
)
def test_codewords_lie_far_apart(languages, distance):
    code = codewords(languages)
    assert (code[:, None] != code).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance
