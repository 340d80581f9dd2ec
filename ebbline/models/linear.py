"""Load logistic models from a table of terms and score with them.

A model has at most one term per known input (32 in total), so it is compiled to a column expression.
Scoring therefore needs no join or shuffle, and sums the terms in a fixed order so that identical rows get
identical scores.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.classification import IS_PREDICTED_POSITIVE, PREDICTION
from ebbline.functions.sql import with_sql_columns, double_literal, text_literal
from ebbline.schemas import FEATURES, MONTH_FEATURE, require_columns

INTERCEPT = "intercept"

# SQL expression for each input that a term can reference.
_INPUTS = {
    INTERCEPT: "1D",
    **{name: f"double({name})" for name in FEATURES},
    **{
        f"{MONTH_FEATURE}_{month}": f"double({MONTH_FEATURE} <=> {month})"
        for month in range(1, 13)
    },
}
_TERM_COLUMNS = ("feature", "center", "spread", "weight")


@dataclass(frozen=True)
class Term:
    """A feature's weight and the scaling parameters used during training."""

    feature: str
    center: float
    spread: float
    weight: float

    @property
    def contribution(self) -> str:
        """SQL for the term's contribution to the log-odds, or 0 if the input is null or a parameter is not finite."""
        params = (self.weight, self.center, self.spread or 1.0)
        if not all(map(math.isfinite, params)):
            return "0D"
        weight, center, spread = map(double_literal, params)
        return (
            f"coalesce({weight} * ({_INPUTS[self.feature]} - {center}) / {spread}, 0D)"
        )


@dataclass(frozen=True)
class LinearModel:
    """A named logistic model."""

    name: str
    terms: tuple[Term, ...]

    @property
    def score(self) -> str:
        """SQL for the churn probability."""
        log_odds = " + ".join(["0D", *(term.contribution for term in self.terms)])
        return f"1 / (1 + exp(-({log_odds})))"

    @property
    def reasons(self) -> str:
        """SQL for the array of terms that raise the score, sorted by descending contribution, then feature name."""
        # Negate the contribution so one ascending sort handles both keys. The zero placeholder sets the array type.
        term_structs = ["struct(0D AS pull, '' AS feature)"] + [
            f"struct(-{term.contribution} AS pull, '{term.feature}' AS feature)"
            for term in self.terms
            if term.feature != INTERCEPT
        ]
        return f"sort_array(filter(array({', '.join(term_structs)}), term -> term.pull < 0))"


def load_linear_models(terms: DataFrame) -> list[LinearModel]:
    """Load models from a table of terms, ignoring terms for features that no longer exist."""
    require_columns(terms, ["model_name", *_TERM_COLUMNS], "the model terms")
    valid_term = F.when(F.col("feature").isin(*_INPUTS), F.struct(*_TERM_COLUMNS))
    model_rows = (
        terms.distinct()
        .groupBy("model_name")
        .agg(F.sort_array(F.collect_list(valid_term)))
        .collect()
    )
    return [
        LinearModel(name, tuple(Term(*term) for term in model_terms))
        for name, model_terms in sorted(model_rows)
    ]


def score_with_models(features: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Return one row per input row and model, adding ``model_name``, ``score`` and ``prediction``."""
    return with_sql_columns(
        _explode_by_model(features, models, lambda model: f"{model.score} AS score"),
        {"prediction": PREDICTION},
    )


def score_reasons(
    features: DataFrame, models: Sequence[LinearModel], top_n: int = 3
) -> DataFrame:
    """Return up to ``top_n`` terms with the largest positive contributions for each predicted churner."""
    with_reasons = _explode_by_model(
        features,
        models,
        lambda model: f"{model.score} AS score, slice({model.reasons}, 1, {top_n}) AS reasons",
    )
    return (
        with_reasons.filter(IS_PREDICTED_POSITIVE)
        .selectExpr("*", "posexplode(reasons) AS (place, reason)")
        .selectExpr(
            "model_name",
            "customer_id",
            "place + 1 AS reason_no",
            "reason.feature",
            "-reason.pull AS contribution",
            "score",
        )
    )


def _explode_by_model(
    df: DataFrame,
    models: Sequence[LinearModel],
    build_fields_sql: Callable[[LinearModel], str],
) -> DataFrame:
    """Explode each row into one row per model, adding ``model_name`` and the fields from ``build_fields_sql``."""
    if not models:
        return _explode_by_model(df, [LinearModel("", ())], build_fields_sql).limit(0)
    structs = [
        f"struct({text_literal(model.name)} AS model_name, {build_fields_sql(model)})"
        for model in models
    ]
    return df.selectExpr("*", f"inline(array({', '.join(structs)}))")
