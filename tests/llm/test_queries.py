"""End-to-end tests for the built-in queries and the corpus pipeline on a data directory."""

import base64
import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from clearwell.llm import queries
from clearwell.llm.byte_bpe import SPLIT_PATTERN
from clearwell.llm.definitions import EXACT_DUPLICATES_SQL, REPEATED_PASSAGES_SQL
from clearwell.llm.simhash import fingerprint
from clearwell.scale.scratch import stored
from tests.llm.corpora import compute_component_ids, make_edge_case_documents
from tests.llm.serial import find_repeated_runs
from tests.support import assert_tables_equal, plan_of, save_parquet

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def data_dir(data_root):
    """Use sf0.1, as smaller scale factors have only a couple of toxic documents in some languages."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def docs(data_dir):
    docs_pdf = (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )
    docs_pdf["content"] = docs_pdf.text.fillna("").str.encode("utf-8")
    docs_pdf["checksum"] = [
        zlib.crc32(str(doc_id).encode()) for doc_id in docs_pdf.index
    ]
    return docs_pdf.join(
        pd.read_parquet(f"{data_dir}/labels.parquet").set_index("doc_id")
    )


@pytest.fixture
def run(spark, data_dir):
    def run_query(query):
        result_df = query(spark, data_dir)
        assert not [
            operator
            for operator in FORBIDDEN_OPERATORS
            if operator in plan_of(result_df)
        ]
        return result_df.toPandas().set_index(result_df.columns[0]).sort_index()

    return run_query


def find_near_duplicate_pairs(fingerprints):
    neighbors = (
        np.flatnonzero(np.bitwise_count(fingerprints ^ value) <= 2)
        for value in fingerprints
    )
    return [
        (a, b) for a, indices in enumerate(neighbors) for b in indices.tolist() if a < b
    ]


def digest(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql", "scale"),
    [
        pytest.param(queries.exact_copies, EXACT_DUPLICATES_SQL, "sf0.1", id="copies"),
        pytest.param(
            queries.repeated_passages, REPEATED_PASSAGES_SQL, "sf0.001", id="passages"
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_root, query, sql, scale):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_root}/{scale}/documents.parquet").create_view(
            "documents"
        )
        assert_tables_equal(
            query(spark, str(data_root / scale)), pa.table(conn.sql(sql))
        )


def test_near_duplicate_clusters_match_brute_force(run, docs):
    clusters = run(queries.simhash_groups)
    fingerprints = np.array(list(map(fingerprint, docs.content))).view(np.uint64)
    edges = find_near_duplicate_pairs(fingerprints)
    assert list(clusters.fingerprint) == [
        f"{value:016x}" for value in fingerprints.tolist()
    ]
    assert list(clusters.component_id) == list(
        docs.index[compute_component_ids(len(docs), edges)]
    )


def test_predicts_language_of_held_out_documents(run, docs):
    result = run(queries.document_languages)
    assert result.held_out.equals(docs.checksum % 5 == 0)
    assert (result.lang_pred == docs.lang)[result.held_out].mean() > 0.97


def test_shards_are_balanced_and_colocate_duplicates(run, docs):
    result = run(queries.document_shards)
    assert np.ptp(np.bincount(result.shard, minlength=8)) <= 1
    assert list(result.text_crc32) == list(map(zlib.crc32, docs.content))
    assert list(result["size"] - 1) == list(map(len, docs.content))
    assert result.groupby(docs.content).shard.nunique().max() == 1


def test_trigrams_outperform_unigrams_on_held_out_documents(run, docs):
    result = run(queries.document_likelihoods)
    held_out = result[result.held_out]
    assert result.held_out.equals(docs.checksum % 5 == 1)
    assert set(result.train_tokens) == {result.n_tokens.sum() - held_out.n_tokens.sum()}
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_token_counts_and_digests_match_tiktoken(spark, data_root):
    dataset_dir = str(data_root / "sf0.001")
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    tokenizer = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    expected = []
    for doc_id, text in pd.read_parquet(f"{dataset_dir}/documents.parquet")[
        ["doc_id", "text"]
    ].values:
        token_ids = tokenizer.encode_ordinary(text)
        serialized_ids = " ".join(map(str, token_ids)).encode()
        expected.append(
            (doc_id, len(token_ids), digest(serialized_ids), digest(text.encode()))
        )
    assert sorted(
        map(tuple, queries.document_tokens(spark, dataset_dir).collect())
    ) == sorted(expected)


def test_repeated_passages_match_brute_force(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    docs_pdf = pd.read_parquet(f"{dataset_dir}/documents.parquet").sort_values("doc_id")
    texts = list(docs_pdf.text.str.encode("utf-8"))

    actual = sorted(map(tuple, queries.repeated_passages(spark, dataset_dir).collect()))

    assert actual == [
        (
            doc_id,
            len(text),
            len(text) - len(deduped_text),
            len(runs),
            digest(deduped_text),
        )
        for doc_id, text, (runs, deduped_text) in zip(
            docs_pdf.doc_id, texts, find_repeated_runs(texts, 200)
        )
    ]


def test_every_page_gets_a_verdict(run, data_dir):
    result = run(queries.url_verdicts)
    assert len(result) == len(pd.read_parquet(f"{data_dir}/pages.parquet"))
    assert set(result.verdict[result.rule.isna()]) == {"allow", "block"}


def test_embedding_link_counts_match_brute_force(run, data_dir):
    embeddings_pdf = pd.read_parquet(f"{data_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert list(run(queries.embedding_groups).n_links) == list(
        (unit_vectors @ unit_vectors.T >= 0.95).sum(1) - 1
    )


def test_source_mix_meets_targets_within_tolerance(run):
    result = run(queries.source_mix)
    by_source = result.groupby("source")
    assert by_source.target.max().sum() == pytest.approx(result["size"].sum())
    deviations = (by_source.taken.sum() - by_source.target.max()).abs()
    assert (deviations <= by_source["size"].max() / 2 + 1).all()
    assert (result.taken <= 3 * result["size"]).all()


def test_predicts_toxicity_of_held_out_documents(run, docs):
    result = run(queries.document_toxicity)
    confusion_matrix = Counter(
        zip(docs.toxic[result.held_out], result.predicted[result.held_out], strict=True)
    )
    assert result.held_out.equals(docs.checksum % 4 == 2)
    assert (
        confusion_matrix[1, 1] > 5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )


def test_pipeline_output_is_filtered_deduplicated_and_decodes_losslessly(run, docs):
    result = run(corpus_pipeline.run)
    selected_docs = docs.loc[result.index.unique()]
    fingerprints = np.array(list(map(fingerprint, selected_docs.content))).view(
        np.uint64
    )

    assert list(result.decoded_sha256) == list(map(digest, docs.content[result.index]))
    assert find_near_duplicate_pairs(fingerprints) == []
    assert selected_docs.toxic.mean() < docs.toxic.mean() / 4
    assert 1 < result.index.value_counts().max() <= 3


@pytest.mark.filterwarnings("ignore:Too few labels")
@pytest.mark.parametrize(
    ("rows", "expected"), [(9, {2: 3, 7: 3, None: 3, 6: 1}), (0, {})]
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, rows, expected):
    save_parquet(
        make_edge_case_documents(spark).limit(rows), tmp_path / "documents.parquet"
    )
    save_parquet(
        spark.sql("SELECT 1L AS doc_id, 1 AS toxic"), tmp_path / "labels.parquet"
    )
    docs = original_df = queries.read_corpus_table(spark, str(tmp_path))

    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original_df.dtypes
        docs = stored(stage(spark, docs, str(tmp_path)))

    result_columns = ["token_ids", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert docs.columns == [
        *original_df.drop("text", *result_columns).columns,
        *result_columns,
    ]
    assert (
        Counter(row.doc_id for row in docs.where("decoded = 'mine'").collect())
        == expected
    )
