"""Build a tokenised training mix from raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last return input rows without modifying them. To run the pipeline as a job::

    spark-submit corpus_pipeline.py <data folder> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from clearwell.files import escape_glob
from clearwell.llm import queries
from clearwell.llm.exact_dedup import drop_exact_duplicates
from clearwell.llm.mixing import cyclic_weights, word_count
from clearwell.llm.simhash import drop_near_duplicates
from clearwell.scale.scratch import create_scratch_folder, scratch_scope
from clearwell.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, and long texts are scored both in full and per passage. Duplicate
    rows are kept or dropped together, and a score equal to the threshold counts as toxic. If there
    are too few labels for a reliable model, all rows are kept with a warning. Empty input gives
    empty output, and ``text`` is the only significant column name.
    """
    return queries.train_toxicity(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID.

    Null and empty texts count as duplicates of each other, as do identical rows. Long texts are
    compared in full, and ties on ID are broken deterministically. Empty input gives empty output,
    and ``doc_id`` and ``text`` are the only significant column names.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest ID in each cluster.

    Null texts and texts without words form one cluster, and long texts are fingerprinted in full.
    Rows with a null ID are kept. If several rows share the smallest ID, identical or not, one is
    kept. Empty input gives empty output, and ``doc_id`` and ``text`` are the only significant
    column names.
    """
    return drop_near_duplicates(docs, **queries.NEAR_DUPLICATE_OPTIONS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of words.

    A null source is treated as a separate source. Null texts and texts without words are dropped,
    and long texts are never truncated. Duplicate rows are counted separately and get the same
    random draw. Empty input gives empty output, and ``doc_id``, ``source`` and ``text`` are the
    only significant column names.
    """
    return queries.MIXER.mix(
        docs, cyclic_weights(docs, queries.SOURCE_WEIGHTS), word_count()
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Null and empty texts produce no tokens, and long texts are encoded in full. Duplicate rows are
    kept, and tied BPE merges are applied left to right. Empty input gives empty output. Other
    columns are preserved unless their names conflict with the four output columns.
    """
    return queries.tokenise(docs).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet to shared scratch storage."""
    docs = queries.read_corpus_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        stage_dir = create_scratch_folder(spark, name)
        # A stage's temporary tables are removed as soon as its output is written.
        with scratch_scope():
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir)
        docs = spark.read.schema(docs.schema).parquet(escape_glob(stage_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenise documents."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised mix")
    arguments = parser.parse_args()
    with scratch_scope():
        run(get_session(), arguments.data_dir).write.parquet(arguments.output)
