"""Toxicity scoring with a weighted lexicon, matched in a single Aho-Corasick pass over normalized text.

Match density is the sum of the matched weights divided by the square root of the text length, so an isolated
match in a long text contributes little while several matches in a short text contribute a lot. The score is a
logistic function of the log density.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

import ahocorasick
from pyspark.sql import Column, DataFrame

from ebbline.llm.folding import fold_text, matches_word, skeleton
from ebbline.llm.tasks import map_texts, text_bytes

STEM_WILDCARD = "*"
THRESHOLD = 0.3

# Added to every word count so that a single low-weight match does not flag a very short text.
_PADDING_WORDS = 25


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms, exceptions and scoring parameters. Terms and exceptions are normalized like the input text.

    Attributes:
        terms: Words and phrases with weights up to 1. A term ending in ``*`` is a stem and matches any longer
            word with that prefix; other terms match whole words only.
        exceptions: Allowlisted words and phrases. Term matches inside them are ignored.
        midpoint: The density at which the score is 0.5.
        steepness: The slope of the score's log-odds with respect to the log density.
    """

    terms: Mapping[str, float]
    exceptions: Collection[str] = ()
    midpoint: float = 0.08
    steepness: float = 3.0


# Common English insults and harmless phrases that contain them. A baseline for when labelled data is scarce.
STARTER_LEXICON = Lexicon(
    terms={
        **dict.fromkeys(
            [
                "asshole",
                "bastard",
                "cretin",
                "dumbass",
                "idiot",
                "imbecile",
                "moron",
                "scumbag",
            ],
            0.9,
        ),
        **dict.fromkeys(
            ["go to hell", "kill yourself", "piece of shit", "fuck", "fuck*"], 0.9
        ),
        **dict.fromkeys(["dumb", "jerk", "loser", "scum", "shut up", "stupid"], 0.5),
    },
    exceptions=[
        "dumb luck",
        "dumb terminal",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
    ],
)


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 at or above the threshold).

    Null texts, empty texts and texts with no matches score 0. Long texts are not truncated. Each row, including
    duplicates, is scored independently from its text, without a shuffle.
    """
    score = _score_column(docs, lexicon, text_col)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Filter to the rows that ``score_toxicity`` scores below the threshold, leaving their columns unchanged."""
    return docs.filter(_score_column(docs, lexicon, text_col) < threshold)


class LexiconMatcher:
    """Matches a lexicon's terms and exceptions with a single automaton. Call it to score UTF-8 text.

    The automaton finds candidates by their confusable skeleton, and each is then verified character by character.
    As a result, ``k111`` matches ``kill``, but ``mail`` does not match ``mall``.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        self._midpoint = lexicon.midpoint
        self._steepness = lexicon.steepness
        self._automaton = ahocorasick.Automaton()
        patterns_by_skeleton = defaultdict(dict)
        for term, weight in [
            *lexicon.terms.items(),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if normalized := fold_text(term):
                pattern = (
                    f" {normalized}"
                    if term.endswith(STEM_WILDCARD)
                    else f" {normalized} "
                )
                patterns_by_skeleton[skeleton(pattern)][pattern] = weight
        for skeleton_key, weights in patterns_by_skeleton.items():
            self._automaton.add_word(
                skeleton_key,
                (len(skeleton_key), not skeleton_key.endswith(" "), weights),
            )
        self._automaton.make_automaton()

    def __call__(self, text: bytes) -> float:
        normalized = fold_text(text.decode(errors="replace"), mark_strokes=True)
        odds = (self.density(normalized) / self._midpoint) ** self._steepness
        return odds / (1 + odds)

    def density(self, normalized: str) -> float:
        """Return the length-adjusted match weight of normalized text. Repeated words contribute sublinearly."""
        match_counts = Counter(
            (normalized[start:end], weight)
            for start, end, weight in self.matches(normalized)
        )
        total_weight = sum(
            weight * math.sqrt(count) for (_, weight), count in match_counts.items()
        )
        return total_weight / math.sqrt(normalized.count(" ") + 1 + _PADDING_WORDS)

    def matches(self, normalized: str) -> list[tuple[int, int, float]]:
        """Return (start, end, weight) for the highest-weight match at each word, ignoring those inside exceptions."""
        if not len(self._automaton):
            return []
        padded = f" {normalized} "
        hits = []
        exception_offsets = set()
        for last_index, (length, is_stem, weights) in self._automaton.iter(
            skeleton(padded)
        ):
            if is_stem and padded[last_index + 1] == " ":
                continue
            start, end = last_index + 1 - length, padded.index(" ", last_index) - 1
            matched_weights = [
                weight
                for pattern, weight in weights.items()
                if matches_word(padded[start : last_index + 1], pattern)
            ]
            if None in matched_weights:
                exception_offsets.update(range(start, end))
            elif matched_weights:
                hits.append((start, max(matched_weights), end))
        valid_hits = (
            hit
            for hit in sorted(hits)
            if not exception_offsets.issuperset(range(hit[0], hit[2]))
        )
        return list(
            {start: (start, end, weight) for start, weight, end in valid_hits}.values()
        )


def _score_column(docs: DataFrame, lexicon: Lexicon, text_col: str) -> Column:
    return map_texts(
        docs.sparkSession,
        text_bytes(text_col),
        partial(LexiconMatcher, lexicon),
        "double",
    )
