"""Corpus token statistics computed from an exact histogram of document token lengths.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over that table give totals,
quantiles and the effect of any context limit. The distinct lengths sum to at most the total token count T, so
the histogram has at most sqrt(2T) + 1 rows: under ten million for 100 TB, and far fewer in practice.
"""

import base64
import re
from collections.abc import Sequence
from decimal import Decimal
from functools import partial
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.llm.tasks import map_texts, text_bytes

# Pre-tokenization pattern that byte-level BPE uses to split text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_LENGTH = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{{_LONG_WHITESPACE_LENGTH},}})(?={_SPACE}|\Z)"
)


class TokenCounter:
    """Counts tokens using a byte-level BPE vocabulary, given as the contents of a ``.tiktoken`` file."""

    def __init__(self, vocabulary: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        self._words = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._blanks = tiktoken.Encoding(
            "blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}
        )

    def __call__(self, raw_text: bytes) -> int:
        # The lookahead overflows the regex engine on very long whitespace runs, so split those out first.
        text = raw_text.decode(errors="replace")
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_LENGTH
            else [text]
        )
        encoded = [
            *map(self._words.encode_ordinary, parts[::2]),
            *map(self._blanks.encode_ordinary, parts[1::2]),
        ]
        return sum(map(len, encoded))


def length_histogram(
    docs: DataFrame, vocabulary_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Return the number of ``documents`` for each token length ``n_tokens``.

    Null and empty texts have length 0, special tokens are treated as ordinary text, and nothing is truncated.
    Duplicate rows are counted separately, other columns are ignored, and empty input returns no rows.
    """
    counter_factory = partial(TokenCounter, Path(vocabulary_path).read_bytes())
    lengths = docs.select(
        map_texts(
            docs.sparkSession, text_bytes(text_col), counter_factory, "long"
        ).alias("n_tokens")
    )
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add cumulative statistics for each length in the histogram:

    - ``documents_at_least`` and ``tokens_at_least``: document and token counts for documents at least this long;
    - ``total_documents`` and ``total_tokens``: corpus totals;
    - ``quantile``: the fraction of documents at most this long;
    - ``truncated_tokens`` and ``truncated_documents``: tokens retained and documents truncated at this limit.
    """
    length_desc_window = Window.orderBy(F.desc("n_tokens"))
    suffix_window = length_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = length_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    document_sum = F.sum("documents")
    token_sum = F.sum(F.col("documents") * F.col("n_tokens"))
    return histogram.select(
        "n_tokens",
        "documents",
        document_sum.over(suffix_window).alias("documents_at_least"),
        token_sum.over(suffix_window).alias("tokens_at_least"),
        document_sum.over(full_window).alias("total_documents"),
        token_sum.over(full_window).alias("total_tokens"),
    ).selectExpr(
        "*",
        "(total_documents - documents_at_least + documents) / total_documents AS quantile",
        "total_tokens - tokens_at_least + n_tokens * documents_at_least AS truncated_tokens",
        "documents_at_least - documents AS truncated_documents",
    )


def length_quantiles(
    suffix_sums: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` whose cumulative fraction of documents reaches each ``probability``."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("Probabilities must lie between 0 and 1")
    fractions = F.array(
        *(
            F.lit(Decimal(str(probability))).cast("decimal(16,15)")
            for probability in probabilities
        )
    )
    candidates = suffix_sums.withColumn("share", F.explode(fractions)).filter(
        "total_documents - truncated_documents >= share * total_documents"
    )
    return candidates.groupBy(F.col("share").cast("double").alias("probability")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncated_totals(suffix_sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_tokens`` (retained), ``lost_tokens`` and ``truncated_documents`` per ``context_limit``."""
    with_limits = suffix_sums.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    over_limit = with_limits.groupBy("context_limit", "total_tokens").agg(
        F.expr(
            "max(if(n_tokens > context_limit, documents_at_least, 0)) AS truncated_documents"
        ),
        F.expr("max(if(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens"),
    )
    with_lost_tokens = over_limit.selectExpr(
        "*", "their_tokens - context_limit * truncated_documents AS lost_tokens"
    )
    return with_lost_tokens.selectExpr(
        "context_limit",
        "total_tokens - lost_tokens AS truncated_tokens",
        "lost_tokens",
        "truncated_documents",
    )
