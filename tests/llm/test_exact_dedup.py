"""Test radix-partitioned exact deduplication against a dictionary keyed by full text."""

import random
from collections import Counter, defaultdict

from clearwell.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from clearwell.sources.tables import create_small_dataframe
from tests.events import shuffled_bytes
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    count_values,
)


def test_texts_differing_by_one_byte_are_not_duplicates(spark, any_size):
    base = "é" * 32 + "a" * 1100
    texts = [
        base[:offset] + "b" + base[offset + 1 :]
        for offset in (32, 33, 1055, 1056, 1131)
    ]
    texts += [
        base,
        base.replace("a", "A"),
        base.upper(),
        "x" + base,
        "X" + base,
        texts[2],
    ]
    texts += ["y" * 64, "Y" * 64, *["a third of all rows"] * 40]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text.encode().lower()].append(doc_id)

    marked_df = mark_exact_duplicates(make_documents(spark, texts))

    expected = [
        (i, ids[-1], len(ids), i == ids[-1]) for ids in groups.values() for i in ids
    ]
    assert count_values(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(expected)


def test_long_texts_are_compared_in_full(spark):
    texts = [LONG_TEXT[:20_000] + suffix for suffix in ("a", "b", "a", "A")]
    deduped_df = drop_exact_duplicates(make_documents(spark, texts), fold_case=False)
    assert count_values(deduped_df, "doc_id") == Counter([1, 2, 3])


def test_texts_are_not_shuffled_even_without_broadcasts(spark, oversized):
    rng = random.Random(0)
    texts = [rng.randbytes(1500).hex() for _ in range(900)]
    with shuffled_bytes(spark) as shuffle_sizes:
        deduped_rows = drop_exact_duplicates(
            make_documents(spark, texts + texts[:100])
        ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == list(range(100, 1000))
    assert sum(shuffle_sizes) < 1000 * 3000 / 3


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "Same", "en", "a"), (1, "same", "en", "b"), (1, "SAME", None, "c")]
    input_dfs = (
        create_small_dataframe(spark, ordered_rows, DOCUMENT_SCHEMA)
        for ordered_rows in (rows, rows[::-1])
    )
    forward_result, reversed_result = (
        drop_exact_duplicates(df).collect() for df in input_dfs
    )
    assert len(forward_result) == 1 and forward_result == reversed_result


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)

    marked_counts = count_values(
        mark_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept", "digit"
    )
    deduped_df = drop_exact_duplicates(docs)

    assert marked_counts[1, 2, 3, False, "mine"] == 2
    assert (
        marked_counts[3, 4, 2, False, "mine"]
        == marked_counts[None, None, 1, True, "mine"]
        == 1
    )
    assert deduped_df.columns == docs.columns
    assert count_values(deduped_df, "doc_id") == Counter([2, 4, 5, 6, 7, None])
    assert count_values(
        drop_exact_duplicates(docs.filter("doc_id = 1")), "doc_id", "kept"
    ) == {(1, "mine"): 1}


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).count() == 0
