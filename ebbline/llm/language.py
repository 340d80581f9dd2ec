"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a text or language in descending order of frequency. Each document
is assigned the language whose profile has the smallest out-of-place distance to its own. N-grams span one to three
characters of a lower-cased, space-padded word, and are packed losslessly into a single integer.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.tasks import (
    column,
    map_texts,
    broadcast_factory,
    find_run_starts,
    split_batch_by_size,
    text_bytes,
)
from ebbline.plans.ordered import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_CODE_BITS = sys.maxunicode.bit_length()
_SPACE = ord(" ")
_CHARACTERS_AT_ONCE = 2**19
_MAX_BUFFERED_NGRAMS = 1_000_000

# Distinct n-grams in ascending order, and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-grams per language. ``size`` is both the maximum profile length and the missing n-gram penalty."""

    grams: Mapping[str, np.ndarray]
    size: int


def fit_language_profiles(
    docs: DataFrame,
    profile_size: int = 3_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Fit profiles from exact n-gram counts over all labelled texts, breaking ties by code point.

    Counts are pre-aggregated in each task before the shuffle, so a dominant language does not cause skew. Rows with
    a null language or no letters are ignored, duplicate rows are all counted, and empty input yields no profiles.

    Raises:
        ValueError: If there are profiles for more than ``MAX_LANGUAGES`` languages.
    """
    counter = broadcast_factory(docs.sparkSession, NgramCounter)
    labelled = docs.select(
        column(lang_col).cast("string").alias("lang"),
        text_bytes(text_col).alias("text"),
    ).dropna()
    partial_counts = labelled.mapInArrow(
        partial(_count_by_language, counter), "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = top_n_per_group(
        counts, ["lang"], [F.desc("count"), F.asc("gram")], profile_size, "rank"
    )
    profiles = ranked.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    )
    languages, ngrams = (
        profiles.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow().columns
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {lang_col} has more than {MAX_LANGUAGES} languages"
        )
    return LanguageProfiles(
        {
            lang.as_py(): profile.values.to_numpy()
            for lang, profile in zip(languages, ngrams)
        },
        profile_size,
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_grams: int = 400,
    text_col: str = "text",
) -> DataFrame:
    """Predict each document's language, adding or replacing the ``lang_pred`` and ``score`` columns.

    N-grams are counted over the full text, and the top ``document_grams`` are compared with each profile. The score
    is ``1 - distance / max_distance``, with ties broken by language name. The result is ``und`` with score 0 if the
    text is null or has no letters, or if there are no profiles. Rows are processed independently.
    """
    identifier_factory = partial(LanguageIdentifier, profiles, document_grams)
    prediction = map_texts(
        docs.sparkSession,
        text_bytes(text_col),
        identifier_factory,
        "struct<lang: string, score: double>",
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


class NgramCounter:
    """Counts the n-grams in a text of any length, one chunk at a time."""

    def __init__(self) -> None:
        self._folded = np.full(sys.maxunicode + 1, _SPACE, np.int32)
        for code_point in range(sys.maxunicode + 1):
            if unicodedata.category(chr(code_point))[0] in "LM":
                self._folded[code_point] = ord(chr(code_point).lower()[0])

    def __call__(self, text: str) -> NgramCounts:
        padded, total = f" {text}  ", None
        for start in range(0, len(padded) - 2, _CHARACTERS_AT_ONCE):
            chunk = padded[start : start + _CHARACTERS_AT_ONCE + 2]
            code_points = self._folded.take(
                np.frombuffer(chunk.encode("utf-32-le"), "<u4")
            ).astype(np.int64)
            first = code_points[:-2]
            second = code_points[1:-1]
            third = code_points[2:]
            in_word = first != _SPACE
            next_in_word = second != _SPACE
            bigrams = first << _CODE_BITS | second
            ngrams = [
                first[in_word],
                bigrams[in_word | next_in_word],
                (bigrams << _CODE_BITS | third)[next_in_word],
            ]
            total = _merge_counts(
                total, np.unique(np.concatenate(ngrams), return_counts=True)
            )
        return total


class LanguageIdentifier:
    """Finds the nearest language profile for a single text."""

    def __init__(self, profiles: LanguageProfiles, document_grams: int) -> None:
        self._count = NgramCounter()
        self._document_grams = document_grams
        self._miss = profiles.size
        self._languages = sorted(profiles.grams)
        profile_arrays = [profiles.grams[language] for language in self._languages] or [
            np.zeros(0, np.int64)
        ]
        # Build an inverted index so the cost per text scales with its matches, not the number of languages.
        ngrams = np.concatenate(profile_arrays)
        order = np.argsort(ngrams)
        self._grams = ngrams[order]
        self._ranks = np.concatenate(
            [np.arange(len(profile)) for profile in profile_arrays]
        )[order]
        self._owners = np.repeat(
            np.arange(len(profile_arrays)), [len(profile) for profile in profile_arrays]
        )[order]

    def __call__(self, raw: bytes) -> tuple[str, float]:
        text = raw.decode(errors="replace")
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = self._count(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_grams]]
        starts = self._grams.searchsorted(profile)
        ends = self._grams.searchsorted(profile, "right")
        doc_ranks = np.repeat(np.arange(len(profile)), ends - starts)
        match_indices = (
            np.arange(len(doc_ranks)) + (ends - np.cumsum(ends - starts))[doc_ranks]
        )
        match_scores = np.maximum(
            0, self._miss - np.abs(self._ranks[match_indices] - doc_ranks)
        )
        max_distance = self._miss * len(profile)
        distances = max_distance - np.bincount(
            self._owners[match_indices], match_scores, len(self._languages)
        )
        nearest = distances.argmin()
        return self._languages[nearest], float(1 - distances[nearest] / max_distance)


def _merge_counts(total: NgramCounts | None, new_counts: NgramCounts) -> NgramCounts:
    if total is None:
        return new_counts
    ngrams, counts = map(np.concatenate, zip(total, new_counts))
    order = np.argsort(ngrams, kind="stable")
    starts = find_run_starts(ngrams[order])
    return ngrams[order[starts]], np.add.reduceat(counts[order], starts)


def _count_by_language(
    counter: Callable[[], NgramCounter], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, NgramCounts] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            language, (ngrams, counts) = totals.popitem()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )

    for batch in batches:
        for chunk in split_batch_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), 4 * _CHARACTERS_AT_ONCE
        ):
            texts_by_language: dict[str, list[bytes]] = {}
            for language, text in zip(
                chunk["lang"].to_pylist(), chunk["text"].to_pylist()
            ):
                texts_by_language.setdefault(language, []).append(text)
            for language, texts in texts_by_language.items():
                totals[language] = _merge_counts(
                    totals.get(language),
                    counter()(b" ".join(texts).decode(errors="replace")),
                )
            if sum(len(ngrams) for ngrams, _ in totals.values()) > _MAX_BUFFERED_NGRAMS:
                yield from flush()
    yield from flush()
