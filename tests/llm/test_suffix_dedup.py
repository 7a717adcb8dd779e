"""Tests for substring deduplication, compared with a brute-force substring count."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clearwell.llm.suffix_dedup import Anchoring, remove_repeated_substrings
from clearwell.llm.suffix_sort import HashedText, Suffixes
from tests.events import shuffled_bytes
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_random_text,
)
from tests.llm.serial import find_repeated_runs


def assert_matches_reference(spark, texts, length, **options):
    rows = (
        remove_repeated_substrings(make_documents(spark, texts), length, **options)
        .sort("doc_id")
        .collect()
    )
    actual = [(list(map(tuple, row.removed)), row.remaining) for row in rows]
    assert actual == find_repeated_runs(
        [(text or "").encode() for text in texts], length
    )


def build_suffix_and_lcp_arrays(content, starts):
    text = HashedText(np.frombuffer(content, np.uint8))
    order, lcp = Suffixes(text, starts, len(content) - starts).sort(
        np.zeros_like(starts)
    )
    return starts[order].tolist(), lcp.tolist()


def test_suffix_and_lcp_arrays_for_banana():
    assert build_suffix_and_lcp_arrays(b"banana", np.arange(6)) == (
        [5, 3, 1, 0, 4, 2],
        [0, 1, 3, 0, 0, 2],
    )


@settings(deadline=None)
@given(st.text("ab\0", max_size=70))
def test_suffixes_sort_lexicographically(text):
    starts, _ = build_suffix_and_lcp_arrays(text.encode(), np.arange(len(text)))
    assert starts == sorted(range(len(text)), key=lambda start: text[start:])


def test_suffix_sort_recovers_from_hash_collision():
    # A Thue-Morse word and its complement have the same polynomial hash modulo 2 ** 64.
    word, complement = (
        bytes(alphabet[n.bit_count() % 2] for n in range(2048))
        for alphabet in (b"ab", b"ba")
    )
    content = word + b"z" + complement + b"y"
    text = HashedText(np.frombuffer(content, np.uint8))
    pair = np.array([[0], [2049], [2049]])

    assert (text.hashed_extension(*pair), text.exact_extension(*pair)) == (2048, 0)
    assert build_suffix_and_lcp_arrays(content, np.array([0, 2049])) == (
        [0, 2049],
        [0, 0],
    )


@pytest.mark.parametrize("length", [1, 7, 30])
def test_random_overlaps_match_brute_force_reference(spark, length):
    rng = random.Random(length)
    shared_text = "".join(rng.choices("abé", k=400))

    def generate_fragment():
        start = rng.randrange(400)
        pattern = "".join(rng.choices("xyz", k=rng.randint(1, 9)))
        return rng.choice(
            [
                shared_text[start : start + rng.randint(0, 60)],
                pattern * 9,
                generate_random_text(rng, 6),
            ]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(0, 5)))
        for _ in range(120)
    ]
    assert_matches_reference(spark, texts, length)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    rng = random.Random(1)
    short, exact, split = (
        generate_random_text(rng, 80)[:length] for length in (199, 200, 300)
    )
    texts = [
        f"1{short}1",
        f"2{short}2",
        f"3{exact}3",
        exact,
        split,
        split[:150],
        split[150:],
    ]
    assert_matches_reference(spark, [*texts, "a" * 200, "b" * 201, "cd" * 100_000], 200)


def test_splitting_skewed_buckets_preserves_matches(spark, any_size):
    rng = random.Random(2)
    boilerplate = generate_random_text(rng, 25)
    texts = [
        f"{generate_random_text(rng, 12)} {boilerplate} {generate_random_text(rng, 12)}"
        for _ in range(300)
    ]
    assert_matches_reference(spark, texts + texts[:1] * 150, 40, bucket_pieces=2)


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    rows = remove_repeated_substrings(make_edge_case_documents(spark), 10).collect()
    texts = [(text or "").encode() for _, text, _, _ in EDGE_CASE_ROWS]
    expected = dict(zip(texts, find_repeated_runs(texts, 10), strict=True))

    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.remaining == expected[(row.text or "").encode()][1] for row in rows)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}
    assert (
        remove_repeated_substrings(make_edge_case_documents(spark).limit(0)).count()
        == 0
    )


def test_split_releases_arrow_batch_memory():
    def split_one_batch():
        content = random.Random(4).randbytes(200_000)
        piece = {
            "number": 0,
            "start": 0,
            "stop": len(content),
            "anchor": 0,
            "content": content,
        }
        batch = pa.RecordBatch.from_pylist([piece | {"is_repeated": False}])
        return sum(map(len, Anchoring(200, 133).split(iter([batch]))))

    bytes_before = pa.total_allocated_bytes()
    assert split_one_batch() > 2000
    assert pa.total_allocated_bytes() - bytes_before < 100_000


def test_texts_without_duplicates_are_not_shuffled(spark):
    rng = random.Random(3)
    docs = make_documents(spark, (rng.randbytes(5000).hex() for _ in range(200)))
    with shuffled_bytes(spark) as shuffle_sizes:
        rows = remove_repeated_substrings(docs).select("removed").collect()
    assert [row.removed for row in rows] == [[]] * 200
    assert sum(shuffle_sizes) < 200 * 10_000 / 2
