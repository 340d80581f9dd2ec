"""Tests for the token length histogram, checked against brute-force per-document counts at each truncation limit."""

import base64
import math
from collections import Counter

import pytest
import regex
import tiktoken

from ebbline.llm.piece_model import tokenizer_file
from ebbline.llm.queries import BYTE_VOCABULARY
from ebbline.llm.token_lengths import (
    SPLIT_PATTERN,
    TokenCounter,
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_suffix_sums,
)
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_edge_case_documents_df, make_edge_case_rows

VOCABULARY_PATH = tokenizer_file(BYTE_VOCABULARY)
TOKEN_RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(bytes.split, VOCABULARY_PATH.read_bytes().splitlines())
}
LENGTHS = [0, 0, 3, 3, 3, 4, 9, 9, 20, 100]


def encoding(pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=TOKEN_RANKS, special_tokens={}
    )


@pytest.fixture(scope="module")
def sums(spark):
    return with_suffix_sums(
        table(spark, list(Counter(LENGTHS).items()), "n_tokens long, documents long")
    )


def test_handles_edge_case_rows(spark):
    encode = encoding(SPLIT_PATTERN).encode_ordinary
    expected = Counter(len(encode(row[1] or "")) for row in make_edge_case_rows())
    assert (
        dict(
            length_histogram(
                make_edge_case_documents_df(spark), VOCABULARY_PATH
            ).collect()
        )
        == expected
    )


def test_counts_tokens_in_whitespace_runs_too_long_for_split_pattern():
    count_tokens = TokenCounter(VOCABULARY_PATH.read_bytes())
    encode_word = encoding("(?s).+").encode_ordinary
    for text in (
        "a" + " " * 1_100_000 + "b c",
        "a" + "\n" * 150_000,
        "\n" * 150_001 + "\x1c" + " \n" * 60_000 + "b",
    ):
        assert count_tokens(text.encode()) == sum(
            len(encode_word(word)) for word in regex.findall(SPLIT_PATTERN, text)
        )


def test_suffix_sums_give_truncated_total_and_quantile_at_each_length(sums):
    for row in sums.collect():
        assert (row.total_documents, row.total_tokens) == (len(LENGTHS), sum(LENGTHS))
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in LENGTHS)
        assert row.quantile == sum(n <= row.n_tokens for n in LENGTHS) / len(LENGTHS)


def test_truncated_totals_match_reference_for_every_limit(sums):
    expected = [
        (
            limit,
            retained_tokens,
            sum(LENGTHS) - retained_tokens,
            sum(n > limit for n in LENGTHS),
        )
        for limit in range(103)
        for retained_tokens in [sum(min(n, limit) for n in LENGTHS)]
    ]
    assert_same_rows(truncated_totals(sums, range(103)), expected)


def test_quantiles_are_exact_at_ties(sums):
    expected = {
        percent / 100: LENGTHS[max(0, math.ceil(percent / 10) - 1)]
        for percent in range(101)
    }
    assert dict(length_quantiles(sums, list(expected)).collect()) == expected
