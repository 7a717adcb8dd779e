"""Test mixing targets against hand-computed values, and sampling against a full sort by odds ratio."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clearwell.llm.mixing import Mixer, cyclic_weights, word_count
from clearwell.sources.tables import create_small_dataframe
from tests.llm.corpora import make_documents, make_edge_case_documents, count_values


def make_weights(spark, **weights):
    return create_small_dataframe(
        spark, list(weights.items()), "source STRING, weight DOUBLE"
    )


def test_redistributes_shortfall_of_capped_sources(spark):
    sizes = {"a": 10, "b": 80, "c": 400, "d": 410, "unlisted": 100}
    rows = [(source,) for source, size in sizes.items() for _ in range(size // 10)]
    docs = create_small_dataframe(
        spark, [(i, *row) for i, row in enumerate(rows)], "doc_id INT, source STRING"
    )

    mixed_df = Mixer().allocate(
        docs, make_weights(spark, a=4, b=2, c=1, d=3), F.lit(10)
    )

    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(
        F.sum(F.col("copies") * 10)
    )
    assert sorted(map(tuple, totals_df.collect())) == [
        ("a", 10, 30, 30),
        ("b", 80, 240, 240),
        ("c", 400, 182.5, 180),
        ("d", 410, 547.5, 550),
        ("unlisted", 100, 0, 0),
    ]


def test_samples_rows_with_lowest_odds_ratio(spark, any_size):
    docs = spark.range(6000, numPartitions=3).selectExpr(
        "id AS doc_id", "'a' AS source"
    )
    sampling_hash = F.xxhash64(F.xxhash64(F.lit(7), "doc_id"), "size")

    mixer = Mixer(share=1.25, size_bias=1, seed=7)
    mixed_df = mixer.allocate(
        docs, make_weights(spark, a=1), F.expr("if(doc_id % 2 = 0, 10, 30)")
    )
    rows = mixed_df.withColumn(
        "u", F.shiftrightunsigned(sampling_hash, 12) / 2.0**52
    ).toPandas()

    inclusion_prob = rows["size"] / 100
    rows = rows.iloc[
        np.argsort((rows.u / (1 - rows.u)) / (inclusion_prob / (1 - inclusion_prob)))
    ]
    num_sampled = (rows.copies == 2).sum()
    assert list(rows.copies) == [2] * num_sampled + [1] * (6000 - num_sampled)
    assert abs(rows["size"][:num_sampled].sum() - 30_000) <= 15
    assert list(rows.groupby("size").copies.mean()) == pytest.approx(
        [1.1, 1.3], abs=0.02
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    weights_df = cyclic_weights(docs, (1, 2))

    mixed_df = Mixer().mix(docs, weights_df, word_count())

    assert dict(weights_df.collect()) == {"a": 1, "b": 2, None: 1}
    assert mixed_df.columns == docs.columns
    copy_counts = count_values(mixed_df, "doc_id", "size")
    assert copy_counts.pop((1, "mine"), 0) in (0, 2)
    assert copy_counts == {
        (6, "mine"): 1,
        (2, "mine"): 3,
        (7, "mine"): 3,
        (None, "mine"): 3,
    }


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_allocates_nothing_for_empty_or_blank_input(spark, texts):
    docs = make_documents(spark, texts)
    mixed_df = Mixer().allocate(docs, cyclic_weights(docs, [1]), word_count())
    assert [(row.target, row.copies) for row in mixed_df.collect()] == [(0, 0)] * len(
        texts
    )
