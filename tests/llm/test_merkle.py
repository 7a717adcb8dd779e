"""Test Merkle manifests against a serial reference tree that does not reuse hash midstates."""

import random

import pytest

from clearwell.llm.merkle import Parent, build_manifest, fold, build_proof_path
from clearwell.sources.tables import create_small_dataframe
from tests.llm import serial
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_random_text,
)

COLUMNS = ("doc_id", "source", "lang", "text")


def collect_sorted_rows(df):
    return sorted(df.toArrow().to_pylist(), key=str)


def make_corpus(spark, sizes):
    rng = random.Random(0)
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-50, 5000), len(langs))
    rows = [
        (doc_id, generate_random_text(rng, 3), lang, None)
        for doc_id, lang in zip(ids, langs, strict=True)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def test_digest_resumed_from_midstate_matches_full_hash():
    children = [serial.sha256(name) for name in "abc"]
    parent = Parent(children)
    for slot in (2, 0, 1, 2):
        modified_children = [*children[:slot], "other", *children[slot + 1 :]]
        assert parent.fold(slot, "other") == serial.sha256("".join(modified_children))
        assert parent.fold(slot, children[slot]) == parent.digest


@pytest.mark.parametrize(("arity", "tile_leaves"), [(2, 4), (3, 9), (2, 1024)])
def test_proofs_match_serial_reference(spark, arity, tile_leaves):
    sizes = {None: 3, "": 1, "Z": 2, "é": 4, "a": 5, "b": 9, "c": 10, "en": 70}
    sizes |= {"\uffff": 16, "\U0001d51e": 17}
    docs = make_corpus(spark, sizes)
    proofs = collect_sorted_rows(
        build_manifest(docs, COLUMNS, arity=arity, tile_leaves=tile_leaves).proofs()
    )

    assert proofs == sorted(
        serial.manifest(collect_sorted_rows(docs), COLUMNS, arity), key=str
    )
    assert all(
        fold(p["leaf"], build_proof_path(p["leaf"], p["proof"])) == p["root"]
        for p in proofs
    )


def test_detects_modified_missing_and_added_rows(spark, any_size):
    rows = [
        (doc_id, f"text {doc_id}", "en" if doc_id % 9 else "de", "a")
        for doc_id in range(60)
    ]
    modified_row = (7, "text 7", "fr", "a")
    added_row = (99, "new", "en", "a")
    docs = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    modified_df = create_small_dataframe(
        spark, [*rows[:7], modified_row, *rows[9:], rows[0], added_row], DOCUMENT_SCHEMA
    )
    manifest = build_manifest(docs, COLUMNS, tile_leaves=8)

    results_by_id = {
        row["doc_id"]: row for row in collect_sorted_rows(manifest.verify(modified_df))
    }

    new_leaf = serial.compute_leaf_hash(
        dict(zip(docs.columns, modified_row, strict=True)), COLUMNS
    )
    failed = {
        doc_id: row["folded_root"]
        for doc_id, row in results_by_id.items()
        if not row["verified"]
    }
    assert len(results_by_id) == 60
    assert failed == {
        7: serial.compute_root_from_proof(new_leaf, results_by_id[7]["proof"]),
        8: None,
    }
    differences = sorted(
        (row.id, row.is_in_copy) for row in manifest.differences(modified_df).collect()
    )
    assert differences == [(7, False), (7, True), (8, False), (99, True)]


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    docs = make_edge_case_documents(spark)
    docs = docs.union(docs.filter("doc_id = 2").withColumn("source", docs.lang))
    verified_df = build_manifest(docs, COLUMNS).verify(docs)

    expected = serial.manifest(collect_sorted_rows(docs), COLUMNS)
    expected = [
        row | {"folded_root": row["root"], "verified": True} for row in expected
    ]
    assert collect_sorted_rows(verified_df) == sorted(expected, key=str)


def test_roots_of_single_leaf_and_empty_trees(spark):
    docs = make_corpus(spark, {"en": 1})
    (row,) = build_manifest(docs, COLUMNS).verify(docs).collect()
    empty_manifest = build_manifest(docs.limit(0), COLUMNS)

    assert (row.proof, row.verified) == ([], True)
    assert row.leaf == row.subroot == row.root
    assert (empty_manifest.root, empty_manifest.verify(docs).count()) == (
        serial.sha256(""),
        0,
    )
