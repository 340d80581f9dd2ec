"""Tests for language identification with rank-order n-gram profiles, checked against a pure Python reference."""

import re
from collections import Counter

from ebbline.llm import language
from ebbline.llm.language import NgramCounter, identify_languages, fit_language_profiles
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, make_edge_case_documents_df

TRAINING_SAMPLES = [
    (
        "en",
        "The weather is fine and the children are playing in the garden with their friends.",
    ),
    ("en", "They think that nothing else matters."),
    ("de", "Das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten."),
    ("ru", "Погода хорошая, и дети играют в саду со своими друзьями."),
    (None, "zzz zzz zzz"),
]


def reference_ngram_profile(text: str, size: int) -> list[str]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_predicts_language_with_smallest_out_of_place_distance(spark):
    reference_profiles = {
        lang: reference_ngram_profile(
            " ".join(text for label, text in TRAINING_SAMPLES if label == lang), 90
        )
        for lang in ("de", "en", "ru")
    }

    def reference_predict(text: str) -> tuple[str, float]:
        doc_profile = reference_ngram_profile(text, 30)
        distance, nearest_lang = min(
            (
                sum(
                    abs(ngrams.index(g) - rank) if g in ngrams else 90
                    for rank, g in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ngrams in reference_profiles.items()
        )
        return nearest_lang, 1 - distance / (90 * len(doc_profile))

    texts = [
        "WITH THE other things",
        "die schönen Kinder",
        "дети в саду",
        "猫",
        "garden " * 50 + "Kinder und " * 500,
    ]
    profiles = fit_language_profiles(
        table(spark, TRAINING_SAMPLES, "lang string, text string"), profile_size=90
    )
    predictions_df = identify_languages(
        make_documents_df(spark, texts), profiles, document_grams=30
    )
    expected = [(n, *reference_predict(text)) for n, text in enumerate(texts)]
    assert [row[1] for row in expected] == ["en", "de", "ru", "de", "de"]
    assert_same_rows(predictions_df.select("doc_id", "lang_pred", "score"), expected)


def test_ngrams_are_counted_across_chunk_boundaries(monkeypatch):
    count_ngrams = NgramCounter()
    expected = [part.tolist() for part in count_ngrams(TRAINING_SAMPLES[0][1])]
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert [part.tolist() for part in count_ngrams(TRAINING_SAMPLES[0][1])] == expected


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark).unionByName(
        make_documents_df(spark, ["12 ½ ² _ \u0301"]), allowMissingColumns=True
    )
    rows = (
        identify_languages(docs, fit_language_profiles(docs))
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert sorted(row for row in rows if row.lang_pred == "und") == [
        (n, "und", 0.0) for n in range(4)
    ]
    assert len(rows) == 12 and all(0 <= row.score <= 1 for row in rows)


def test_language_is_undetermined_without_profiles(spark):
    docs = make_documents_df(spark, ["some words"])
    assert (
        identify_languages(docs, fit_language_profiles(docs.limit(0))).first().lang_pred
        == "und"
    )
