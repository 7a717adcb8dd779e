"""Test SimHash fingerprints against a reference implementation, and pigeonring search against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from clearwell.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_near_duplicates,
    link_fingerprints,
)
from clearwell.settings import configured
from clearwell.sources.tables import create_small_dataframe
from tests.events import shuffled_bytes
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    compute_component_ids,
    make_edge_case_documents,
    generate_random_text,
    count_values,
)

ALL_BITS = (1 << 64) - 1


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "two\x0bWords", "a b c d", "É\u00a0x y\x1cz " * 5, LONG_TEXT],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bits = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )

    assert fingerprint(text.encode()) & ALL_BITS == sum(
        is_set << bit for bit, is_set in enumerate(bits)
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 9), (1, 9), (2, 500), (2, 25), (5, 500)]
)
def test_connected_components_match_brute_force(spark, distance, bucket_limit):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, -1, rng.getrandbits(63)):
        for _ in range(120):
            flipped_bits = rng.sample(range(64), rng.randint(1, distance + 3))
            fingerprints.add(
                centre
                ^ sum(-(1 << 63) if bit == 63 else 1 << bit for bit in flipped_bits)
            )
    fingerprints = sorted(fingerprints)
    nodes_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "node LONG"
    )

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        edges = link_fingerprints(nodes_df, distance, bucket_limit).collect()

    component_ids = compute_component_ids(
        len(fingerprints), [tuple(map(fingerprints.index, edge)) for edge in edges]
    )
    assert component_ids == compute_component_ids(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, distance)
    )
    assert len(set(component_ids)) > 3


def test_clusters_near_duplicate_texts(spark):
    rng, texts = random.Random(1), []
    for _ in range(5):
        original = generate_random_text(rng, 700)
        texts += [
            original,
            original.upper(),
            *(f"{original} {generate_random_text(rng, 2)}" for _ in range(8)),
        ]
    rng.shuffle(texts)
    expected = compute_component_ids(
        50, find_near_duplicate_pairs([fingerprint(text.encode()) for text in texts], 2)
    )

    clusters_df = cluster_near_duplicates(make_documents(spark, texts))

    assert count_values(clusters_df, "doc_id", "component_id") == Counter(
        enumerate(expected)
    )
    assert 5 <= len(set(expected)) < 15


def test_texts_are_not_shuffled_even_without_broadcasts(spark, oversized):
    rng = random.Random(0)
    texts = [rng.randbytes(1500).hex(" ", 10) for _ in range(900)]
    with shuffled_bytes(spark) as shuffle_sizes:
        deduped_rows = drop_near_duplicates(
            make_documents(spark, texts + texts[:100])
        ).collect()
    assert {row.doc_id: row.text for row in deduped_rows} == dict(enumerate(texts))
    assert sum(shuffle_sizes) < 1000 * 3000 / 5


def test_handles_edge_case_rows(spark, any_size):
    docs = make_edge_case_documents(spark)

    clusters_df = cluster_near_duplicates(docs)
    deduped_df = drop_near_duplicates(docs)

    assert count_values(clusters_df, "component_id") == {
        1: 3,
        3: 3,
        6: 1,
        7: 1,
        None: 1,
    }
    assert count_values(clusters_df.filter("fingerprint = 0"), "doc_id") == Counter(
        [3, 4, 5]
    )
    assert deduped_df.columns == docs.columns
    assert count_values(deduped_df, "doc_id") == Counter([1, 3, 6, 7, None])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
