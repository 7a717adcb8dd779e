"""Test that byte-level BPE encoding matches tiktoken and that decoding round-trips exactly."""

import os
import random
from pathlib import Path
from string import ascii_lowercase, digits

import pytest
import tiktoken
from pyspark.sql import functions as F

from clearwell.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from clearwell.llm.queries import RANK_FILE
from clearwell.llm.unicode_classes import to_java_regex
from clearwell.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    generate_random_text,
)
from tests.support import plan_of

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TINY_BPE = ByteBpe.from_ranks(BYTE_RANKS | {b"aa": 256, b"aaa": 257, b"aaaa": 259})


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.from_rank_file(Path(os.environ["TOKENIZER_DIR"], RANK_FILE))


def assert_matches_tiktoken(codec, encoded_df):
    ranks = {token: rank for rank, token in enumerate(codec.pieces) if token}
    reference = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = codec.decode(encoded_df).collect()
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    return rows


def test_edge_case_texts_match_tiktoken(spark, codec):
    rng = random.Random(3)
    alphabet = [
        *"aeiouxyzTH019 \n\t'.-é文🙂\u00a0\u0085\u2028\u3000\x1c\x0b½\u0301\ufeff",
        "'ll",
        "  ",
    ]
    texts = ["".join(rng.choices(alphabet, k=80)) for _ in range(150)]
    texts += [
        generate_random_text(rng, 40, "th in er on tion an st ou") for _ in range(30)
    ]
    texts += ["".join(rng.choices("qzxjkv", k=length)) for length in range(58, 70)]
    texts += [
        char * length for char in "a=! 0" for length in (2, 3, 5, 31, 62, 63, 64, 3001)
    ]
    texts += [
        "<|endoftext|>",
        "I'M we're",
        generate_random_text(rng, 150).replace(" ", ""),
    ]
    texts += [
        "".join(rng.choices(letters, k=50_000))
        for letters in (ascii_lowercase, "文字の語")
    ]

    encoded_df = codec.encode(make_documents(spark, texts), common_words=200)

    assert len(assert_matches_tiktoken(codec, encoded_df)) == len(texts)
    assert "Exchange" not in plan_of(encoded_df) and "Python" not in plan_of(encoded_df)


def test_long_runs_without_split_points_match_tiktoken(spark, codec):
    rng = random.Random(4)

    def generate_char_runs(alphabet):
        return "".join(
            rng.choice(alphabet) * rng.choice([1, 1, 1, 2, 9, 150]) for _ in range(400)
        )

    texts = ["".join(rng.choices(alphabet, k=100_000)) for alphabet in (digits, "acgt")]
    texts += [
        generate_char_runs(alphabet) for alphabet in (digits, "acgt", "-=_*.#")
    ] + ["ÃÂ" * 3000, "ab" * 999]
    texts += [
        f"{letter}'s 1{letter}"
        for letter in "\u9fff\u0870\ua7c0\u2c5f\U00031350\U0001e4f0"
    ]
    assert_matches_tiktoken(
        codec, codec.encode(make_documents(spark, texts, 8), common_words=0)
    )


def test_falls_back_to_encoding_whole_run_when_windows_mismatch(spark):
    # Each pair merges before the one to its left, so the last letter determines all token boundaries.
    letters = bytes(range(1, 128))
    pair_ranks = {
        letters[offset : offset + 2]: 400 - offset for offset in range(len(letters) - 1)
    }
    codec = ByteBpe.from_ranks(BYTE_RANKS | pair_ranks, "(?s).+")
    row = codec.encode(
        make_documents(spark, [letters.decode()]), common_words=0
    ).first()
    assert row.token_ids == [
        1,
        *(
            pair_ranks[letters[offset : offset + 2]]
            for offset in range(1, len(letters), 2)
        ),
    ]


def test_unicode_classes_match_tiktoken_for_all_code_points(spark):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern in (r"\p{L}", r"\p{N}", r"\s"):
        reference = tiktoken.Encoding(
            "t", pat_str=pattern, mergeable_ranks=BYTE_RANKS, special_tokens={}
        )
        matching_chars = F.regexp_replace("text", to_java_regex(f"[^{pattern}]"), "")
        actual = make_documents(spark, [all_chars]).select(matching_chars).first()[0]
        assert actual.encode() == bytes(reference.encode_ordinary(all_chars))


def test_latin_word_boundaries_match_tiktoken(spark, codec):
    chars = map(chr, [*range(0x180), 0x301, 0x3B1, 0x2028, 0x9FFF, 0x31350])
    texts = [
        f"{char}the{char} caf\xe9{char}'s {char}{char}ing.{char} end{char}"
        for char in chars
    ]
    assert_matches_tiktoken(
        codec, codec.encode(make_documents(spark, texts), common_words=0)
    )


def test_handles_edge_case_rows(spark, codec):
    rows = assert_matches_tiktoken(
        codec, codec.encode(make_edge_case_documents(spark), common_words=2000)
    )
    assert [row.word for row in rows] == ["mine"] * 9


def test_tied_merges_apply_left_to_right(spark):
    docs = make_documents(spark, ["a" * length for length in range(1, 12)])
    assert_matches_tiktoken(TINY_BPE, TINY_BPE.encode(docs, common_words=0))


def test_decode_accepts_known_ids_and_rejects_unknown_ids(spark):
    ids_df = create_small_dataframe(
        spark, [([0xC3, 256],), ([],), (None,)], "token_ids ARRAY<INT>"
    )
    assert [row.decoded for row in TINY_BPE.decode(ids_df).collect()] == [
        b"\xc3aa",
        b"",
        None,
    ]
    with pytest.raises(Exception, match="Unknown token id"):
        TINY_BPE.decode(
            create_small_dataframe(spark, [([258],)], "token_ids ARRAY<INT>")
        ).collect()


def test_rejects_invalid_merge_ranks():
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe.from_ranks({b"a": 0})
    with pytest.raises(ValueError, match="lower rank"):
        ByteBpe.from_ranks(BYTE_RANKS | {b"abc": 256, b"ab": 257})


def test_handles_empty_input(spark):
    assert TINY_BPE.encode(make_documents(spark, []), common_words=4).count() == 0
