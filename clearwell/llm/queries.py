"""Predefined corpus queries, each taking a Spark session and a data directory.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). Queries that train
a model hold out and flag one fold of the ids, so the output can also be used for evaluation.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.files import escape_glob, join_path
from clearwell.functions.text import ascii_lower
from clearwell.llm.byte_bpe import ByteBpe
from clearwell.llm.embedding_dedup import cluster_similar_vectors
from clearwell.llm.exact_dedup import mark_exact_duplicates
from clearwell.llm.frames import assign_fold, pack_rows, text_or_empty, unpack_rows
from clearwell.llm.language import train_language_profiles
from clearwell.llm.merkle import build_manifest
from clearwell.llm.mixing import Mixer, cyclic_weights, word_count
from clearwell.llm.ngram_model import train_ngram_model
from clearwell.llm.sharding import assign_shards
from clearwell.llm.simhash import cluster_near_duplicates
from clearwell.llm.suffix_dedup import remove_repeated_substrings
from clearwell.llm.toxicity import ToxicityModel, train_toxicity_model
from clearwell.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    train_url_classifier,
)

NEAR_DUPLICATE_OPTIONS = {"shingle_words": 3, "max_distance": 2}
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
MIXER = Mixer(share=1.0, max_copies=3)
MIN_REPEAT_BYTES = 200
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(escape_glob(join_path(data_dir, f"{name}.parquet")))


def train_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``data_dir``, holding out a quarter of the labels."""
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        assign_fold("doc_id", 4) != 2
    )
    return train_toxicity_model(read_corpus_table(spark, data_dir), labels_df)


def tokenise(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded text.

    ``tokenizer_dir`` holds the rank file and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    codec = ByteBpe.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return unpack_rows(
        codec.decode(pack_rows(codec.encode(docs_df), token_ids=F.col("token_ids"))),
        **summary_columns,
    )


def verify_documents(docs_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Return each document's Merkle manifest entry and whether it is unchanged in ``copy_df``.

    ``proof_sha256`` is the digest of the sibling hashes in its proof, ordered from leaf to root.
    """
    verification_df = build_manifest(docs_df, MANIFEST_COLUMNS).verify(copy_df)
    proof_digest = F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256).alias(
        "proof_sha256"
    )
    return verification_df.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(
        read_corpus_table(spark, data_dir), **NEAR_DUPLICATE_OPTIONS
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus."""
    held_out = (assign_fold("doc_id", 5) == 0).alias("held_out")
    docs_df = read_corpus_table(spark, data_dir).select(
        "doc_id", held_out, "text", "lang"
    )
    return (
        train_language_profiles(docs_df.filter("NOT held_out"))
        .predict(docs_df)
        .drop("text", "lang")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards whose row counts differ by at most one.

    Identical texts share a shard until it is full, then overflow together to the next on the ring.
    """
    text_bytes = text_or_empty("text").cast("binary")
    docs_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    assigned_df = assign_shards(docs_df, 8, group_column="text_hash").drop("text_hash")
    return assigned_df.withColumn("grown_shard", F.lit(None).cast("int"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability with a trigram model trained on 80% of the corpus."""
    docs_df = read_corpus_table(spark, data_dir)
    held_out = assign_fold("doc_id", 5) == 1
    model = train_ngram_model(docs_df.filter(~held_out), order=3)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    count_columns = ("n_tokens", "n_known", train_tokens)
    return model.score(docs_df).select(
        "doc_id", held_out.alias("held_out"), *count_columns, "base_score", "score"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests to verify the round trip."""
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return tokenise(docs_df).drop("text", "token_ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the document to keep per group."""
    marked_df = mark_exact_duplicates(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return marked_df.withColumn(
        "text_sha256", F.sha2(ascii_lower(text_or_empty("text")), 256)
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL, using rule-matched URLs as training labels for the rest."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = train_url_classifier(apply_rules(pages_df, URL_RULES)).judge(
        pages_df, URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95 and its cluster's first vector."""
    return cluster_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.95
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 1, 2, 3."""
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "source", "text")
    mixed_df = MIXER.allocate(
        docs_df, cyclic_weights(docs_df, SOURCE_WEIGHTS), word_count()
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    held_out = (assign_fold("doc_id", 4) == 2).alias("held_out")
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", held_out, "text")
    scored_df = train_toxicity(spark, data_dir).score(docs_df).drop("text")
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document lies in 200-byte substrings repeated in the corpus."""
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return remove_repeated_substrings(docs_df, MIN_REPEAT_BYTES).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("remaining")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )
