"""Learn a toxicity lexicon's terms, exceptions and score curve from labelled documents."""

import heapq
import math
from dataclasses import replace
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.sql import with_sql_columns, double_literal
from ebbline.llm.folding import fold_text
from ebbline.llm.tasks import column, map_texts, text_bytes
from ebbline.llm.toxicity import STARTER_LEXICON, STEM_WILDCARD, Lexicon, LexiconMatcher
from ebbline.plans.materialize import materialize
from ebbline.plans.sizing import broadcast_if_small

STEM_LENGTHS = range(3, 9)

_ANCHORS = 8
_ANCHOR_WORDS = 3
# The prior assumes that about one term in a thousand is toxic.
_PRIOR_LOG_ODDS = math.log(1e-3)
# Terms that also appear in clean texts are common words that match often, so they are heavily downweighted.
_PURITY_EXPONENT = 3
_MIN_TERM_WEIGHT = 0.1
_MIN_EXCEPTION_SUPPORT = 3
_DENSITY_BINS_PER_UNIT = 20


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = STARTER_LEXICON,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Extend ``base_lexicon`` with words and stems that predict toxicity, then fit its exceptions and score curve.

    Args:
        docs: IDs and texts. Null texts are treated as empty. Duplicates and near-duplicates share a single vote.
        labels: IDs and labels. Rows with a null ID or a label other than 0 or 1 are ignored, and an ID with
            conflicting labels is toxic. If either class is missing, ``base_lexicon`` is returned unchanged.
        base_lexicon: Initial lexicon. Terms are kept unless the labels contradict them; exceptions are always kept.
        max_examples: Maximum number of labelled IDs to train on, sampled by ID hash.
        max_terms: Maximum number of entries to learn, applied separately to terms and exceptions.
    """
    text_df = docs.select(
        column(id_col).alias("id"), text_bytes(text_col).alias("text")
    )
    label_df = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    examples = _build_examples(text_df, label_df, max_examples)
    terms = _learn_terms(examples, base_lexicon, max_terms)
    if terms is None:
        return base_lexicon
    lexicon = replace(base_lexicon, terms=terms)
    lexicon = replace(
        lexicon,
        exceptions=[
            *base_lexicon.exceptions,
            *_learn_exceptions(examples, lexicon, max_terms),
        ],
    )
    return _fit_curve(examples, lexicon)


def _build_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return normalized texts (``folded``) with weighted ``toxic`` and ``clean`` votes, one of which is 0.

    Without downweighting, every rare word in a heavily duplicated toxic text would look toxic. A text's smallest
    shingle hashes (``anchors``) form a MinHash sketch, and its vote is divided by the typical text count per hash.
    """
    valid_labels = (
        labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled_docs = docs.join(
        broadcast_if_small(
            valid_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
        ),
        "id",
    )
    schema = "struct<folded: string, anchors: array<long>>"
    preprocessed = map_texts(
        docs.sparkSession, F.col("text"), lambda: _preprocess_text, schema
    )
    examples = sampled_docs.select("label", preprocessed.alias("prepared")).select(
        "label", "prepared.*"
    )
    examples = materialize(
        examples.withColumn("example", F.monotonically_increasing_id())
    )

    min_hashes = examples.select(
        "example", "label", F.explode("anchors").alias("anchor")
    )
    shared_hashes = min_hashes.groupBy("label", "anchor").count().filter("count > 1")
    hashes_by_example = min_hashes.join(
        broadcast_if_small(shared_hashes), ["label", "anchor"]
    ).groupBy("example")
    duplicate_counts = hashes_by_example.agg(
        F.get(F.sort_array(F.collect_list("count"), asc=False), _ANCHORS // 3).alias(
            "family"
        )
    )
    return examples.join(
        broadcast_if_small(duplicate_counts), "example", "left"
    ).selectExpr(
        "folded",
        "label / coalesce(family, 1) AS toxic",
        "(1 - label) / coalesce(family, 1) AS clean",
    )


def _preprocess_text(text: bytes) -> tuple[str, list[int]]:
    normalized = fold_text(text.decode(errors="replace"))
    words = normalized.encode().split()
    shingles = set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(_ANCHOR_WORDS, len(words))))),
        )
    )
    min_hashes = [
        value >> 1
        for value in heapq.nsmallest(_ANCHORS, map(xxhash.xxh3_64_intdigest, shingles))
    ]
    padding_hashes = [
        xxhash.xxh32_intdigest(normalized.encode(), seed)
        for seed in range(_ANCHORS - len(min_hashes))
    ]
    return normalized, min_hashes + padding_hashes


def _sum_votes_by_term(df: DataFrame, term_expr: str) -> DataFrame:
    """Sum the toxic and clean votes, grouped by a scalar or generator SQL expression aliased as ``term``."""
    votes = df.selectExpr(f"{term_expr} AS term", "toxic", "clean")
    return votes.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _learn_terms(
    examples: DataFrame, base_lexicon: Lexicon, max_terms: int
) -> dict[str, float] | None:
    """Weight each term by how far its toxic rate exceeds the base rate, times the probability this is not chance."""
    word_votes = materialize(
        _sum_votes_by_term(
            examples, "explode(array_distinct(split(folded, ' ')))"
        ).filter("term != ''")
    )
    toxic_total, clean_total = word_votes.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return None
    base_rate = double_literal(toxic_total / (toxic_total + clean_total))
    terms = with_sql_columns(
        word_votes.union(_aggregate_stem_votes(word_votes)),
        {"share": f"(toxic + {base_rate} / 2) / (toxic + clean + 0.5)"},
    )
    log_odds = f"toxic * ln(share / {base_rate}) + clean * ln((1 - share) / (1 - {base_rate})) + {_PRIOR_LOG_ODDS}"
    excess_rate = f"(share - {base_rate}) / (1 - {base_rate})"
    terms = with_sql_columns(
        terms,
        {
            "weight": f"round(pow({excess_rate}, {_PURITY_EXPONENT}) / (1 + exp(-({log_odds}))), 6)"
        },
    )
    is_predictive = F.expr(f"share >= 0.5 AND weight >= {_MIN_TERM_WEIGHT}")
    is_base_term = F.col("term").isin(*base_lexicon.terms)
    candidates = terms.filter(is_predictive | is_base_term).orderBy(
        is_base_term.desc(), F.desc("weight"), "term"
    )

    weights = dict(base_lexicon.terms)
    for row in (
        candidates.withColumn("telling", is_predictive)
        .limit(max_terms + len(weights))
        .collect()
    ):
        if row.telling:
            weights[row.term] = max(row.weight, weights.get(row.term, 0))
        elif row.clean > row.toxic + 1:
            del weights[row.term]
    return weights


def _aggregate_stem_votes(word_votes: DataFrame) -> DataFrame:
    """Sum word votes by stem, excluding the top word's toxic votes since one word is no evidence for the others."""
    stem_exprs = [
        f"if(length(term) > {n}, concat(left(term, {n}), '{STEM_WILDCARD}'), NULL)"
        for n in STEM_LENGTHS
    ]
    stem_votes = word_votes.selectExpr(
        f"explode(array({', '.join(stem_exprs)})) AS term", "toxic", "clean"
    ).dropna()
    return stem_votes.groupBy("term").agg(
        F.expr("sum(toxic) - max(toxic) AS toxic"), F.sum("clean").alias("clean")
    )


def _learn_exceptions(
    examples: DataFrame, lexicon: Lexicon, max_terms: int
) -> list[str]:
    """Return matches, alone or with an adjacent word, that recur in clean documents but are rare in toxic ones."""
    contexts = map_texts(
        examples.sparkSession,
        F.col("folded"),
        partial(_ContextFinder, lexicon),
        "array<string>",
    )
    exceptions = _sum_votes_by_term(
        examples.withColumn("contexts", contexts), "explode_outer(contexts)"
    ).filter(
        f"term IS NOT NULL AND round(clean, 6) >= {_MIN_EXCEPTION_SUPPORT} AND round(clean - 10 * toxic, 6) >= 0"
    )
    return [
        row.term
        for row in exceptions.orderBy(F.round("clean", 6).desc(), "term")
        .limit(max_terms)
        .collect()
    ]


class _ContextFinder:
    def __init__(self, lexicon: Lexicon) -> None:
        self._matcher = LexiconMatcher(lexicon)

    def __call__(self, normalized: str) -> list[str]:
        padded, contexts = f"{normalized}  ", set()
        for start, end, _ in self._matcher.matches(normalized):
            prev_word_start = padded.rfind(" ", 0, max(0, start - 1)) + 1
            next_word_end = padded.index(" ", end + 1)
            contexts |= {
                normalized[start:end],
                normalized[prev_word_start:end],
                normalized[start:next_word_end],
            }
        return sorted(contexts)


def _fit_curve(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Grid-search midpoint and steepness by log loss, regularized towards the current values when labels are few."""
    density = map_texts(
        examples.sparkSession,
        F.col("folded"),
        lambda: LexiconMatcher(lexicon).density,
        "double",
    )
    bin_expr = (
        f"round(ln(density) * {_DENSITY_BINS_PER_UNIT}) / {_DENSITY_BINS_PER_UNIT}"
    )
    histogram = [
        row
        for row in _sum_votes_by_term(
            examples.withColumn("density", density), bin_expr
        ).collect()
        if row.term is not None
    ]
    log_density, toxic_votes, clean_votes = np.array(sorted(histogram)).reshape(-1, 3).T

    log_shift, log_scale = (
        axis.reshape(-1, 1)
        for axis in np.meshgrid(np.linspace(-3, 3, 121), np.linspace(-1, 1, 21))
    )
    log_odds = (
        lexicon.steepness
        * np.exp(log_scale)
        * (log_density - math.log(lexicon.midpoint) - log_shift)
    )
    loss = (
        np.logaddexp(0, -log_odds) @ toxic_votes
        + np.logaddexp(0, log_odds) @ clean_votes
    )
    best_index = np.argmin(loss + 8 * (log_shift**2 + log_scale**2).ravel())
    return replace(
        lexicon,
        midpoint=lexicon.midpoint * math.exp(log_shift[best_index, 0]),
        steepness=lexicon.steepness * math.exp(log_scale[best_index, 0]),
    )
