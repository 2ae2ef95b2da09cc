"""Tests comparing token counts and BPE token IDs with SentencePiece and Hugging Face Tokenizers."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_DOCUMENTS, make_corpus, make_edge_case_corpus
from tests.rows import values
from tripflow.llm.byte_pairs import (
    BytePairTokenizer,
    decoded_text,
    encode_documents,
    merge_pairs,
)
from tripflow.llm.token_counts import TokenCounter, count_merges, count_tokens
from tripflow.llm.word_cache import WordCache

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
PIECES = str(TOKENIZER_DIR / "piece_bpe_32k.model")
BYTES = str(TOKENIZER_DIR / "byte_bpe_50k.json")

_EDGE_CASE_FRAGMENTS = (
    "<|endoftext|>",
    "<|endof",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "▁",
    " ",
    "   ",
    " " * 17,
    "\n",
    "\r\n",
    "\t",
    "'s",
    "'ll",
    "'S",
    "the",
    "ing",
    "aaaa",
    "123",
    ");",
    "\x1c",
    "\x85",
    "\xa0",
    "՘",
    "\U00010940",
    "é",
    "�",
    "🙂",
)
TEXTS = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=15
).map("".join)


@pytest.fixture(scope="module")
def pieces():
    return TokenCounter.from_file(PIECES), SentencePieceProcessor(model_file=PIECES)


@pytest.fixture(scope="module")
def byte_pairs():
    return BytePairTokenizer.from_file(BYTES), Tokenizer.from_file(BYTES)


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    assert count_merges("abc", {"bc": 0, "ab": 1}) == 1
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert merge_pairs([1, 2, 3], {(2, 3): 0, (1, 2): 1}, [23, 12]) == [1, 23]
    assert merge_pairs([1, 1, 1, 1, 1], {(1, 1): 0, (11, 11): 1}, [11, 1111]) == [
        1111,
        1,
    ]


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_token_counts_match_reference(pieces, text):
    counter, reference = pieces
    assert counter.count(text) == len(reference.encode(text))


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_token_ids_match_reference_and_round_trip(byte_pairs, text):
    tokenizer, reference = byte_pairs
    ids = tokenizer.encode(text).tolist()
    assert ids == reference.encode(text, add_special_tokens=False).ids
    assert tokenizer.decode(ids) == text


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decoding_arbitrary_ids_matches_reference(byte_pairs, ids):
    tokenizer, reference = byte_pairs
    assert tokenizer.decode(ids) == reference.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairTokenizer.from_file(str(TOKENIZER_DIR / "word_bpe_49k.json"))


def test_word_cache_respects_capacity_and_retains_early_entries():
    cache = WordCache(len, capacity=10)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 10 and "x" in cache


def test_counts_tokens_in_edge_case_rows(spark, pieces):
    counter, reference = pieces
    actual = values(
        count_tokens(make_edge_case_corpus(spark), counter),
        "doc_id",
        "n_bytes",
        "n_tokens",
    )
    expected = [
        (row[0], len((row[1] or "").encode()), len(reference.encode(row[1] or "")))
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_encodes_and_decodes_edge_case_rows(spark, byte_pairs):
    tokenizer, reference = byte_pairs
    encoded_df = encode_documents(make_edge_case_corpus(spark), tokenizer)
    decoded_df = encoded_df.withColumn(
        "text", decoded_text(spark, "token_ids", tokenizer)
    )
    texts = [row[1] or "" for row in EDGE_CASE_DOCUMENTS]
    assert values(decoded_df, "text", "token_ids") == sorted(
        (text, reference.encode(text).ids) for text in texts
    )


def test_decoding_skips_null_ids(spark, byte_pairs):
    ids_df = spark.sql("SELECT explode(array(NULL, array(64, NULL, 65))) AS ids")
    assert values(
        ids_df.select(decoded_text(spark, "ids", byte_pairs[0]).alias("text")), "text"
    ) == ["", "ab"]


def test_handles_empty_corpus(spark, pieces, byte_pairs):
    assert count_tokens(make_corpus(spark, []), pieces[0]).isEmpty()
    assert encode_documents(make_corpus(spark, []), byte_pairs[0]).isEmpty()
