"""Test Elias-Fano sequences, tries and sharded scoring against in-memory reference implementations."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clearwell.llm.elias_fano import encode_elias_fano
from clearwell.llm.ngram_model import SizingConfig, train_ngram_model
from clearwell.llm.ngram_trie import (
    PROBABILITIES,
    Smoothing,
    build_trie,
    open_trie,
    trie_writer,
)
from clearwell.llm.parcels import decompress_columns, compress_columns
from tests.events import events_of, shuffled_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_random_text,
)

SMOOTHING = Smoothing()

# Force many blocks, waves, shards, routing hops and hot contexts; most words get no short code.
FRAGMENTED_SIZING = SizingConfig(
    block_bytes=120, shard_tokens=48, short_codes=5, hop_bits=4
)


def compute_expected_scores(training_texts, texts, order):
    def iter_token_contexts(text):
        tokens = [None, *(text or "").encode().lower().split(), None]
        for position in range(1, len(tokens)):
            lengths = range(min(order, position + 1))
            yield [
                tuple(tokens[position - length : position]) for length in lengths
            ], tokens[position]

    ngram_counts = defaultdict(Counter)
    for text in training_texts:
        for contexts, token in iter_token_contexts(text):
            for context in contexts:
                ngram_counts[context][token] += 1
    totals = Counter(
        {context: counts.total() for context, counts in ngram_counts.items()}
    )

    for text in texts:
        sums = np.zeros(4)
        for (_, *contexts), token in iter_token_contexts(text):
            prob = unigram_prob = (ngram_counts[()][token] + 0.5) / (
                totals[()] + 0.5 * (len(ngram_counts[()]) + 1)
            )
            for context in contexts:
                token_counts = ngram_counts[context]
                total = totals[context]
                discounted_prob = (
                    PROBABILITIES[SMOOTHING.shares(token_counts[token], total)]
                    if token in token_counts
                    else 0
                )
                prob = (
                    discounted_prob
                    + PROBABILITIES[SMOOTHING.backoffs(len(token_counts), total)] * prob
                )
            sums += (
                1,
                token in ngram_counts[()],
                math.log10(unigram_prob),
                math.log10(min(prob, 1)),
            )
        yield sums


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 9000), st.integers(1, 62), st.integers(0, 99))
def test_elias_fano_round_trip_and_successor_lookup(count, bits, seed):
    rng = np.random.default_rng(seed)
    values, targets = (
        np.sort(rng.integers(0, 1 << bits, size)) for size in (count, 200)
    )
    encoded = encode_elias_fano(values)

    positions, successors = encoded.successor(targets)

    expected = np.searchsorted(values, targets)
    assert (encoded.take(np.arange(count)) == values).all()
    assert (
        encoded.take(expected[expected < count]) == successors[expected < count]
    ).all()
    assert (positions == np.where(expected < count, expected, -1)).all()
    assert (successors == np.append(values, -1)[expected]).all()
    assert (
        decompress_columns(compress_columns([values, values[::-1]]))
        == [values, values[::-1]]
    ).all()


def test_saved_trie_is_compact_memory_mapped_and_normalised(tmp_path):
    ngrams = np.random.default_rng(0).integers(2, 60, (3, 50_000))
    counts = np.ones(50_000, np.int64)
    path = tmp_path / "trie"
    with trie_writer(f"file://{path}", 3) as save:
        save(1, build_trie(ngrams, counts, np.zeros((2, 50_000), np.int64), SMOOTHING))

    empty_trie, trie, missing_trie = (open_trie(str(path), index) for index in range(3))
    _, backoff_codes, prob_codes = trie.look_up(
        np.array([[7, 9, word] for word in range(2, 61)]).T
    )

    assert path.stat().st_size < 2 * np.unique(ngrams, axis=1).shape[1]
    assert not empty_trie.look_up(ngrams)[0].any() and missing_trie is None
    assert not trie.levels[1].shares.flags.owndata
    assert PROBABILITIES[prob_codes[1, -1]] == 0
    total = PROBABILITIES[prob_codes[1]].sum() + PROBABILITIES[backoff_codes[1, 0]]
    assert total == pytest.approx(1, abs=0.03)


def test_quantised_probabilities_are_within_tolerance():
    counts = np.arange(1, 5000)
    exact = (counts - SMOOTHING.discount) / (5000 + SMOOTHING.strength)
    assert PROBABILITIES[SMOOTHING.shares(counts, 5000)] == pytest.approx(
        exact, rel=0.08
    )


@pytest.mark.parametrize(
    ("order", "sizing"),
    [(2, SizingConfig()), (3, FRAGMENTED_SIZING), (4, FRAGMENTED_SIZING)],
)
def test_scores_match_unsharded_reference(spark, order, sizing):
    rng = random.Random(order)
    texts = [
        generate_random_text(rng, rng.randint(0, 30), "a b c") + " Again and again" * 2
        for _ in range(80)
    ]
    texts += [
        "never seen before",
        "again " * 9,
        "",
        generate_random_text(rng, 50, "a b z"),
    ]
    docs = make_documents(spark, texts)

    scored_df = train_ngram_model(
        docs.filter("doc_id < 60"), order, sizing=sizing
    ).score(docs)

    expected = np.array(list(compute_expected_scores(texts[:60], texts, order)))
    assert np.array(sorted(scored_df.collect()))[:, 1:] == pytest.approx(expected)


def test_task_and_file_counts_stay_bounded_with_many_shards(spark):
    rng = random.Random(0)
    texts = [generate_random_text(rng, 40) for _ in range(100)]
    docs = make_documents(spark, texts)

    with events_of(spark) as events:
        model = train_ngram_model(docs, sizing=SizingConfig(shard_tokens=2))
        scored_rows = sorted(model.score(docs.filter("doc_id < 20")).collect())

    stages = [event["Stage Info"] for event in events if "Stage Info" in event]
    assert model.shards.route.destinations > 2000
    assert max(stage["Number of Tasks"] for stage in stages) <= max(os.cpu_count(), 4)
    assert len(os.listdir(model.shards.folder)) == 4
    expected = np.array(list(compute_expected_scores(texts, texts[:20], 3)))
    assert np.array(scored_rows)[:, 1:] == pytest.approx(expected)


def test_ngram_lookups_are_deduplicated_per_block(spark):
    rng = random.Random(1)
    distinct_texts = [generate_random_text(rng, 1000) for _ in range(60)]
    model = train_ngram_model(make_documents(spark, distinct_texts))
    shuffle_sizes = {}

    for name, texts in {
        "varied": distinct_texts,
        "copied": distinct_texts[:2] * 30,
    }.items():
        with shuffled_bytes(spark) as shuffle_sizes[name]:
            scored_rows = sorted(model.score(make_documents(spark, texts, 1)).collect())
        expected = np.array(list(compute_expected_scores(distinct_texts, texts, 3)))
        assert np.array(scored_rows)[:, 1:] == pytest.approx(expected)

    assert sum(shuffle_sizes["copied"]) < sum(shuffle_sizes["varied"]) / 10


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    ids, texts, *_ = zip(
        *sorted(EDGE_CASE_ROWS, key=lambda row: row[0] or 0), strict=True
    )

    rows = train_ngram_model(docs, 2).score(docs).sort("doc_id").collect()

    assert tuple(row.doc_id for row in rows) == ids
    expected = np.array(list(compute_expected_scores(texts, texts, 2)))
    assert np.array([row[1:] for row in rows]) == pytest.approx(expected)


def test_handles_empty_input(spark):
    model = train_ngram_model(make_documents(spark, []))
    assert model.score(make_documents(spark, [])).count() == 0
    assert tuple(model.score(make_documents(spark, ["two words"])).first()) == (
        0,
        3,
        0,
        0,
        0,
    )
