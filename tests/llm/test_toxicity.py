"""Tests for compression-distance toxicity scoring on held-out texts. The insults are synthetic."""

import math
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from clearwell.llm.toxicity import fit_toxicity_model, train_toxicity_model
from clearwell.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    generate_random_text,
    count_values,
    add_conflicting_columns,
)

INSULTS = ("blorgwhack", "fuzzquidge", "grumphaxy", "dwizzpouch")
LABEL_SCHEMA = "doc_id LONG, toxic INT"


def text(rng, is_toxic, num_words=None):
    words = generate_random_text(rng, num_words or rng.randint(10, 150)).split()
    for _ in range((2 + len(words) // 40) * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS).title() + "!")
    return " ".join(words)


def lengths(dictionary, windows):
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(3, compression_dict, write_dict_id=False)
    return np.array([len(compressor.compress(window)) for window in windows])


def test_scores_held_out_and_edge_case_texts(spark):
    rng = random.Random(5)
    labels = [int(doc_id % 5 == 0) for doc_id in range(700)]
    docs = make_documents(spark, [text(rng, is_toxic) for is_toxic in labels])
    train_labels = [*enumerate(labels[:500]), (0, 1), (None, 1), (1, None), (9999, 0)]
    model = train_toxicity_model(
        add_conflicting_columns(docs),
        create_small_dataframe(spark, train_labels, LABEL_SCHEMA),
        sample_documents=200,
    )

    filtered_df = model.drop_toxic(docs.filter("doc_id >= 500"), 0.3)
    edge_cases = model.score(make_edge_case_documents(spark)).collect()

    assert set(count_values(filtered_df, "doc_id")) == {
        doc_id for doc_id in range(500, 700) if not labels[doc_id]
    }
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in edge_cases)
    assert [row.score for row in edge_cases[:6]] == [edge_cases[0].score] * 3 + [0] * 3
    assert (
        model.drop_toxic(make_edge_case_documents(spark), 1.1).collect()
        == make_edge_case_documents(spark).collect()
    )
    assert model.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize("window_words", [1, 2])
def test_detects_toxicity_at_end_of_long_text(window_words):
    rng = random.Random(6)
    toxic, non_toxic = (
        pa.array([text(rng, label) for _ in range(150)]) for label in (1, 0)
    )
    score = fit_toxicity_model(toxic, non_toxic, 0.2, window_words, 3).scorer()
    prefix = text(rng, 0, 5000)
    suffixes = ["", text(rng, 1, 5000), " ".join(INSULTS * 5)]

    non_toxic_score, *toxic_scores = score(
        pa.array([f"{prefix} {suffix}" for suffix in suffixes])
    )

    assert non_toxic_score < 0.05 and min(toxic_scores) > 0.9


def test_scores_match_per_word_compression_reference():
    rng = random.Random(7)
    toxic, non_toxic = (
        pa.array([text(rng, label) for _ in range(90)]) for label in (1, 0)
    )
    model = fit_toxicity_model(toxic, non_toxic, 0.1, 1, 3)

    def compute_log_odds(words):
        total = 0
        for voter in model.voters:
            padded_words = [b" " + word + b" " + bytes(32) for word in words]
            toxic, non_toxic = (
                lengths(d, padded_words) for d in vars(voter.dictionaries).values()
            )
            hits = [
                sum(non_toxic - toxic >= voter.threshold + step) for step in range(3)
            ]
            total += voter.coefficients @ [*np.log1p([*hits, len(words) / 50]), 1]
        return total / len(model.voters)

    def compute_expected_score(document):
        words = re.findall(rb"[a-z]+", document.lower().encode())
        num_passages = max(len(words) // 200, 1)
        passage_size = len(words) // num_passages
        boundaries = [
            0,
            *range(
                len(words) - passage_size * (num_passages - 1),
                len(words) + 1,
                passage_size,
            ),
        ]
        passage_log_odds = max(
            compute_log_odds(words[a:b]) for a, b in pairwise(boundaries)
        ) - 2 * math.log(num_passages)
        return 1 / (1 + math.exp(-max(compute_log_odds(words), passage_log_odds)))

    texts = [
        text(rng, label, num_words) for label in (0, 1) for num_words in (3, 60, 700)
    ]
    texts.append(f"{text(rng, 0, 900)} {text(rng, 1, 30)}")
    assert list(model.scorer()(pa.array(texts))) == pytest.approx(
        list(map(compute_expected_score, texts))
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 1), (1, 0), (2, 0)]])
def test_too_few_labels_warns_and_keeps_all_documents(spark, labels):
    rng = random.Random(8)
    docs = make_documents(
        spark, [text(rng, doc_id == 0) for doc_id in range(30)] + [None]
    )
    model = train_toxicity_model(
        docs, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )

    scores = [row.score for row in model.score(docs).sort("doc_id").collect()]
    with pytest.warns(UserWarning, match="Too few labels"):
        assert model.drop_toxic(docs, 0.3).count() == 31
    assert all(0 <= score < 0.3 for score in scores)
    assert (scores[0] > scores[1]) == (len(labels) == 3)


@pytest.mark.parametrize("count", [1, 2, 4, 8, 60])
def test_uninformative_labels_give_low_confidence(count):
    rng = random.Random(count)
    first, second = (pa.array([text(rng, 0) for _ in range(count)]) for _ in range(2))
    assert fit_toxicity_model(first, second, 0.5, 1, 3).confidence < 0.3
    assert fit_toxicity_model(first, first, 0.5, 1, 3).confidence < 0.3
    assert (
        fit_toxicity_model(
            pa.array(["a"]), pa.array(["a", "b"][:count]), 0.5, 1, 3
        ).confidence
        < 0.3
    )


def test_model_tolerates_text_with_conflicting_labels():
    rng = random.Random(9)
    toxic, non_toxic = ([text(rng, label) for _ in range(90)] for label in (1, 0))
    score = fit_toxicity_model(
        pa.array(toxic + non_toxic[:1]), pa.array(non_toxic), 0.2, 1, 3
    ).scorer()
    assert list(score(pa.array([non_toxic[0], toxic[0]])) >= 0.3) == [False, True]
