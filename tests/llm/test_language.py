"""Test hyperdimensional language profiles against a reference implementation and held-out texts."""

import random
from functools import cache

import numpy as np
import pytest

from clearwell.llm.language import Encoder, train_language_profiles
from clearwell.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_random_text,
    count_values,
)

# Synthetic languages; "aa" and "bb" share the same alphabet.
SYLLABLES = {
    "aa": "ta ro mi en sul ka",
    "bb": "at or im ne lus ak",
    "cc": "жи ло ва 文 字 μα",
}


def compute_reference_profile(encoder, text):
    """Compute the profile of a lowercase, single-spaced text one n-gram at a time."""
    ngram_size = encoder.letters

    @cache
    def encode_letter(letter, position):
        bits = np.unpackbits(encoder._letter_vectors(np.array([ord(letter)]))[0])
        return np.roll(1 - 2 * bits.astype(int), 8 * position)

    ngrams = (
        text[start : start + ngram_size] for start in range(len(text) - ngram_size + 1)
    )
    return sum(
        np.prod(list(map(encode_letter, ngram, range(ngram_size))), axis=0)
        for ngram in ngrams
    )


@pytest.mark.parametrize("letters", [1, 3, 40])
def test_profile_is_sum_of_ngram_vectors(letters):
    encoder = Encoder(128, letters)
    expected = compute_reference_profile(encoder, " abc äbc abc " + "xy" * 30 + " ")
    assert (
        encoder.profile([("Abc, 42 Äbc\nabc_" + "xy" * 30).encode()]) == expected
    ).all()


def test_prototypes_and_predictions_match_serial_reference(spark):
    rng, encoder = random.Random(1), Encoder(256)
    rows = [
        (i, generate_random_text(rng, 4, SYLLABLES[lang]), lang, None)
        for i, lang in enumerate(list(SYLLABLES) * 15)
    ]
    # "zz" has the same training texts as "aa" and loses the tie because it sorts later.
    rows += [
        (100 + doc_id, text, "zz", None)
        for doc_id, text, lang, _ in rows
        if lang == "aa"
    ]
    docs = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    profiles = np.array(
        [compute_reference_profile(encoder, f" {text} ") for _, text, _, _ in rows]
    )
    languages = [*SYLLABLES, "zz"]
    sums = np.array(
        [profiles[[row[2] == lang for row in rows]].sum(axis=0) for lang in languages]
    )
    prototypes, unit_vectors = (
        m / np.linalg.norm(m, axis=1, keepdims=True) for m in (sums, profiles)
    )
    similarities = unit_vectors @ prototypes[:3].T

    model = train_language_profiles(docs, encoder)
    predictions = model.predict(docs).sort("doc_id").collect()

    assert model.prototypes == pytest.approx(prototypes)
    assert [row.lang_pred for row in predictions] == [
        languages[best] for best in similarities.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(similarities.max(axis=1))
    with pytest.raises(ValueError, match="more than 3"):
        train_language_profiles(docs, encoder, max_languages=3)


def test_profile_counts_do_not_overflow_at_16_bits():
    assert np.abs(Encoder(64).profile([b"a" * 200_000])).min() >= 199_996


def test_predicts_language_of_held_out_texts(spark):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 40
    rows = [
        (i, generate_random_text(rng, 12, SYLLABLES[lang]), lang, None)
        for i, lang in enumerate(languages)
    ]
    docs = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(2)

    predictions_df = train_language_profiles(docs.filter("doc_id < 60")).predict(
        docs.filter("doc_id >= 60")
    )

    assert count_values(predictions_df, "lang", "lang_pred") == {
        (lang, lang): 20 for lang in SYLLABLES
    }


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    model = train_language_profiles(docs)

    rows = model.predict(docs).collect()

    assert [row.lang_pred for row in rows] == ["en"] * 3 + ["und"] * 3 + [
        "en",
        "xx",
        "el",
    ]
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in rows)
    assert model.identify("12 ½ — 🙂".encode()) == ("und", 0)
    assert model.identify(b"q")[0] in model.languages


def test_handles_empty_input(spark):
    model = train_language_profiles(make_documents(spark, []))
    assert model.predict(make_documents(spark, [])).count() == 0
    assert model.identify(b"words") == ("und", 0)
