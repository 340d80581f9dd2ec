"""Tests for text normalization, lexicon matching and lexicon training. The insults and obfuscations are synthetic."""

import pytest

from ebbline.llm.folding import fold_text
from ebbline.llm.toxicity import (
    STARTER_LEXICON,
    THRESHOLD,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    score_toxicity,
)
from ebbline.llm.toxicity_training import learn_lexicon
from tests.building import table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents_df,
    make_random_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You 1D10T!!", "you idiot"),
        ("$tup!d m0r0n, l0$3r", "stupid moron loser"),
        ("іdіоt МОRΟN", "idiot moron"),
        ("ｓｃｕｍ 𝐬𝐜𝐮𝐦 sc\u200bu\xadm scum$$$", "scum scum scum scum"),
        ("room 455 costs $5", "room 455 costs 5"),
        ("Re\u0301sumé_x", "résumé x"),
        (
            "s\u0336c\u0336u\u0336m\u0336 sc\u200eum sc\ufe0fum m\u03360\u0336ron",
            "scum scum scum moron",
        ),
        ("İDİOT", "idiot"),
        ("नमस्ते दुनिया, مَرْحَبًا", "नमस्ते दुनिया مَرْحَبًا"),
        ("", ""),
    ],
)
def test_normalizes_obfuscated_text(text, folded):
    assert fold_text(text) == folded


@pytest.mark.parametrize(
    ("text", "matched"),
    [
        ("scum", [("scum", 0.5)]),
        ("scumble viscum", []),
        ("pond scum, you scum", [("scum", 0.5)]),
        ("grob grobby grobling grobnik", [("grobby", 0.25), ("grobling", 1.0)]),
        ("go\n away", [("go away", 0.75)]),
    ],
)
def test_matches_words_stems_and_phrases_but_skips_exceptions(text, matched):
    terms = {"SCUM": 0.5, "grob*": 0.25, "grobling": 1.0, "go away": 0.75}
    matcher = LexiconMatcher(Lexicon(terms, exceptions=["pond scum", "grobnik"]))
    assert [
        (fold_text(text)[start:end], weight)
        for start, end, weight in matcher.matches(fold_text(text))
    ] == matched


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("you 1oser", "you loser"),
        ("you |d!ot", "you idiot"),
        ("k111 yourse1f", "kill yourself"),
        ("go to he11", "go to hell"),
        ("you 1mbec11e", "you imbecile"),
    ],
)
def test_ambiguous_leetspeak_characters_match_i_or_l(disguised, plain):
    matcher = LexiconMatcher(STARTER_LEXICON)
    assert matcher(disguised.encode()) == matcher(plain.encode()) > THRESHOLD


def test_literal_i_and_l_stay_distinct_and_exceptions_match_leetspeak():
    matcher = LexiconMatcher(
        Lexicon({"mall": 1.0, "mail": 0.5, "slob*": 1.0}, exceptions=["mail list"])
    )
    assert [matcher(text) for text in (b"mali", b"MAII", b"siobhan", b"mail 1ist")] == [
        0,
        0,
        0,
        0,
    ]
    assert (
        matcher(b"ma11")
        == matcher(b"mall")
        == matcher(b"s1obby")
        > matcher(b"MAIL")
        > 0
    )


def test_distinguishes_words_that_differ_by_vowel_sign():
    matcher = LexiconMatcher(Lexicon({"दिन": 1.0}))
    assert matcher("एक दिन".encode()) > matcher("एक दान".encode()) == 0


def test_score_is_normalized_by_full_text_length():
    matcher = LexiconMatcher(STARTER_LEXICON)
    assert matcher.density(
        f"{make_random_text(70, 1)} idiot scum scum scum scum"
    ) == pytest.approx((0.9 + 0.5 * 2) / 10)
    assert (
        matcher(b"you idiot")
        > THRESHOLD
        > matcher(f"{make_random_text(50_000, 1)} idiot".encode())
        > 0
    )
    assert LexiconMatcher(Lexicon({}))(b"you idiot") == 0


def test_learns_words_stems_and_exceptions_but_ignores_duplicated_text(spark):
    toxic_texts = [
        f"{make_random_text(25, n)} blarg {make_random_text(25, -n)} zonk{make_random_text(1, n)}"
        for n in range(1, 61)
    ]
    toxic_texts += [
        f"{make_random_text(40, 999)} blarg teapot {make_random_text(40, 998)} zonkal {make_random_text(1, n)}"
        for n in range(300)
    ]
    clean_texts = [make_random_text(50, n) for n in range(100, 700)] + [
        f"{make_random_text(25, n)} blarg berry jerk" for n in range(700, 706)
    ]
    labels_df = table(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))],
        LABEL_SCHEMA,
    )

    lexicon = learn_lexicon(
        make_documents_df(spark, toxic_texts + clean_texts), labels_df
    )

    assert {"blarg", "zonk*", "idiot"} <= set(lexicon.terms) and not {
        "teapot",
        "jerk",
        "bla*",
    } & set(lexicon.terms)
    matcher = LexiconMatcher(lexicon)
    for suffix, is_toxic in {
        "bl4rg": True,
        "zonkunseen": True,
        "blarg berry": False,
        "teapot": False,
    }.items():
        assert (
            matcher(f"{make_random_text(20, 5_000)} {suffix}".encode()) >= THRESHOLD
        ) == is_toxic


def test_returns_starter_lexicon_when_a_label_class_is_missing(spark):
    labels_df = table(
        spark, [(4, 0), (4, 0), (5, None), (None, 1), (9, 7)], LABEL_SCHEMA
    )
    assert (
        learn_lexicon(make_edge_case_documents_df(spark), labels_df) == STARTER_LEXICON
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark).unionByName(
        make_documents_df(spark, ["1diot, m0ron"]), allowMissingColumns=True
    )
    lexicon = learn_lexicon(
        docs,
        table(
            spark,
            [(0, 1), (0, 0), (1, 1), (2, 0), (4, 0), (5, 0), (-8, 0)],
            LABEL_SCHEMA,
        ),
    )
    rows = (
        score_toxicity(docs, lexicon).select("doc_id", "score", "predicted").collect()
    )
    assert len(rows) == 12 and [
        (row.doc_id, row.predicted) for row in rows if row.score
    ] == [(0, 1)]
    filtered_df = drop_toxic(docs, lexicon)
    assert (
        filtered_df.dtypes == docs.dtypes
        and filtered_df.filter("score = 'score'").count() == 11
    )
