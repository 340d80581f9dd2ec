"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target word count is met in two steps. First, every document is copied once for each full pass over the
source that fits in the target. For the remainder, each document gets an inclusion probability proportional to its
priority and is ranked by random odds divided by its inclusion odds. The lowest-ranked documents form a fixed-size
sample and get one extra copy.

To avoid sorting an entire source, documents are bucketed by rank and only the bucket containing the cutoff is
sorted. The result is a sampling plan with one row per source, which can be applied without shuffling the documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.sql import with_sql_columns, double_literal
from ebbline.llm.tasks import column, map_texts, text_bytes
from ebbline.plans.materialize import materialize
from ebbline.plans.sizing import broadcast_if_small

# Quantize priorities to this many steps per doubling to keep their cardinality low within each source.
_STEPS_PER_DOUBLING = 4


@dataclass(frozen=True)
class MixSettings:
    """Settings for the target source mix.

    Attributes:
        weights: A mapping from source to weight, where omitted sources have weight 0; or a sequence of weights
            assigned round-robin to the sources in code point order, nulls last.
        budget: Size of the mix as a multiple of the corpus size.
        max_copies: Maximum copies per document. A source's shortfall is redistributed to the others by weight.
        size_exponent: A document's priority is its size raised to this power. Use 0 for uniform sampling.
        priority_col: Optional column, such as a quality score, that multiplies the priority. Values that are not
            positive and finite are treated as 1.
        fixed: Whether a sample has a fixed number of ``words``, which meets the target to within half a document,
            or a fixed number of ``documents``, which meets it only in expectation.
        seed: Sampling depends only on the seed, id and text, so it is deterministic under any partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 1
    size_exponent: float = 0.5
    priority_col: str | None = None
    fixed: Literal["words", "documents"] = "words"
    seed: int = 42
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_copies) < 0
            or self.fixed not in ("words", "documents")
        ):
            raise ValueError(f"Invalid settings: {self}")


def allocate_copies(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each input row's id, ``size`` in words, ``source_size``, ``target``, ``inclusion`` and ``copies``.

    ``inclusion`` is the target inclusion probability of the last copy. Null and blank texts have size 0 and get no
    copies. Long texts are not truncated. A null source is treated as its own source. Duplicate rows share a rank, so
    they are sampled or skipped together. Other columns are ignored, and empty input yields no rows.
    """
    sampling_rows = materialize(_prepare_sampling_rows(docs, settings).drop("row"))
    return _with_copies(
        sampling_rows, _build_sampling_plan(sampling_rows, settings)
    ).select(
        F.col("id").alias(settings.id_col),
        "size",
        "source_size",
        "target",
        "inclusion",
        "copies",
    )


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Replicate each row by its copy count from ``allocate_copies``, preserving all columns."""
    sampling_rows = _prepare_sampling_rows(docs, settings)
    allocated = _with_copies(
        sampling_rows,
        _build_sampling_plan(materialize(sampling_rows.drop("row", "id")), settings),
    )
    return allocated.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _prepare_sampling_rows(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Pack each document into a ``row`` struct and add sampling inputs. ``pool`` is the source's non-null join key."""
    text = text_bytes(settings.text_col)
    source = column(settings.source_col).cast("string")
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), column(settings.id_col), text), 12
    )
    uniform = (random_bits + 0.5) / 2.0**52
    raw_priority = (
        column(settings.priority_col).cast("double")
        if settings.priority_col
        else F.lit(1.0)
    )
    sampling_rows = docs.select(
        F.struct("*").alias("row"),
        column(settings.id_col).alias("id"),
        source.alias("source"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("pool"),
        map_texts(docs.sparkSession, text, lambda: _count_words, "long").alias("size"),
        F.log(uniform / (1 - uniform)).alias("random_log_odds"),
        F.when((raw_priority > 0) & (raw_priority < float("inf")), F.log2(raw_priority))
        .otherwise(0.0)
        .alias("priority"),
    )
    steps_expr = f"round({_STEPS_PER_DOUBLING} * (priority + {settings.size_exponent} * log2(greatest(size, 1))))"
    return with_sql_columns(
        sampling_rows, {"priority": f"pow(2, {steps_expr} / {_STEPS_PER_DOUBLING})"}
    )


def _count_words(text: bytes) -> int:
    return len(text.split())


def _build_sampling_plan(sampling_rows: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's base copy count (``whole``), ranking parameters and rank cutoff."""
    units_expr = "size" if settings.fixed == "words" else "least(size, 1)"
    priority_stats = sampling_rows.groupBy("pool", "source", "priority").agg(
        F.sum("size").alias("words"),
        F.count("*").alias("documents"),
        F.expr(f"sum({units_expr}) AS units"),
    )
    priority_stats = materialize(priority_stats)
    source_stats = priority_stats.groupBy("pool", "source").agg(
        F.sum("words").alias("source_size"),
        F.ceil(F.sqrt(F.sum("documents")) / 8).alias("slices_per_unit"),
    )
    targets = with_sql_columns(
        _with_targets(source_stats, settings),
        {"whole": "floor(target / greatest(source_size, 1))"},
    )
    remainders = with_sql_columns(
        priority_stats.join(targets.drop("source"), "pool"),
        {"rest": "target - whole * source_size"},
    )
    with_level = _with_water_filling_level(
        remainders, ["pool"], capacity="words", weight="words * priority", budget="rest"
    )
    sampling_params = with_level.groupBy(
        "pool", "source_size", "target", "whole", "level", "slices_per_unit"
    ).agg(
        F.expr(
            "round(sum(if(level * priority < 1, level * priority * units, 0))) AS sample_size"
        )
    )
    sampling_params = materialize(sampling_params)
    candidates = _with_pareto_rank(
        sampling_rows.join(broadcast_if_small(sampling_params), "pool")
    ).filter("rank IS NOT NULL")
    return sampling_params.join(
        _compute_rank_cutoffs(
            candidates.selectExpr(
                "pool", "sample_size", "rank", f"{units_expr} AS units"
            )
        ),
        "pool",
        "left",
    )


def _with_targets(source_stats: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the budget across sources. This is the only global step, and it processes one row per source."""
    weighted = source_stats.withColumn("weight", _source_weight(settings.weights))
    weighted = with_sql_columns(
        weighted,
        {"budget": f"{double_literal(settings.budget)} * sum(source_size) OVER ()"},
    )
    capacity = f"{settings.max_copies} * source_size"
    with_level = _with_water_filling_level(weighted, [], capacity, "weight", "budget")
    return with_level.selectExpr(
        *source_stats.columns, f"least({capacity}, level * weight) AS target"
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        source_index = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        return F.lit([float(weight) for weight in weights])[source_index % len(weights)]
    weight_by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = F.map_from_arrays(
        F.lit(list(weight_by_source)).cast("array<string>"),
        F.lit(list(weight_by_source.values())),
    )
    mapped_weight = F.coalesce(F.try_element_at(lookup, "source"), F.lit(0.0))
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _with_water_filling_level(
    df: DataFrame, group_cols: Sequence[str], capacity: str, weight: str, budget: str
) -> DataFrame:
    """Add the ``level`` at which each group's sum of ``least(capacity, level * weight)`` equals its budget.

    Rows saturate in order of capacity / weight. Treating all preceding rows as saturated gives each row a lower bound
    on the level, and the largest bound is the level. If the budget exceeds total capacity, every row saturates.
    """
    saturation_window = Window.partitionBy(*group_cols).orderBy(
        F.expr(f"try_divide({capacity}, {weight})")
    )
    preceding_capacity = F.expr(f"sum(if({weight} > 0, {capacity}, 0))").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    reverse_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc("place"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = df.withColumns(
        {
            "full": F.coalesce(preceding_capacity, F.lit(0)),
            "place": F.row_number().over(saturation_window),
        }
    )
    lower_bound = F.try_divide(
        F.expr(f"{budget} - full"), F.expr(f"sum({weight})").over(reverse_window)
    )
    level = F.coalesce(F.max("bound").over(Window.partitionBy(*group_cols)), F.lit(0.0))
    return ranked.withColumn("bound", lower_bound).select(
        *df.columns, level.alias("level")
    )


def _with_pareto_rank(sampling_rows: DataFrame) -> DataFrame:
    """Add ``inclusion`` and, where it is strictly between 0 and 1, the log Pareto ``rank`` scaled to bucket units."""
    with_inclusion = with_sql_columns(
        sampling_rows, {"inclusion": "if(size > 0, least(1D, level * priority), 0D)"}
    )
    rank_expr = "(random_log_odds - ln(inclusion / (1 - inclusion))) * slices_per_unit"
    return with_sql_columns(
        with_inclusion,
        {"rank": f"CASE WHEN inclusion > 0 AND inclusion < 1 THEN {rank_expr} END"},
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's rank cutoff (``cut``), below which documents total as close to ``sample_size`` as possible.

    For n documents, each rank bucket (``slice``) holds at most about 2 sqrt(n), and there are O(sqrt(n)) buckets.
    """
    bucketed = ranked.withColumn("slice", F.floor("rank"))
    bucket_totals = bucketed.groupBy("pool", "sample_size", "slice").agg(
        F.sum("units").alias("units")
    )
    bucket_totals = with_sql_columns(
        bucket_totals,
        {
            "missing": "sample_size + units - sum(units) OVER (PARTITION BY pool ORDER BY slice)"
        },
    )
    boundary_buckets = bucket_totals.filter("missing > 0 AND missing <= units").select(
        "pool", "slice", "missing"
    )
    boundary_rows = bucketed.join(
        broadcast_if_small(boundary_buckets), ["pool", "slice"]
    )
    rank_totals = boundary_rows.groupBy("pool", "slice", "missing", "rank").agg(
        F.sum("units").alias("units")
    )
    rank_totals = with_sql_columns(
        rank_totals,
        {
            "surplus": "sum(units) OVER (PARTITION BY pool ORDER BY rank) - units / 2 > missing"
        },
    )
    return rank_totals.groupBy("pool").agg(
        F.expr("min(if(surplus, rank, slice + 1)) AS cut")
    )


def _with_copies(sampling_rows: DataFrame, sampling_plan: DataFrame) -> DataFrame:
    ranked = _with_pareto_rank(
        sampling_rows.join(broadcast_if_small(sampling_plan), "pool")
    )
    return with_sql_columns(
        ranked,
        {
            "copies": "CAST(if(size > 0, whole, 0) + if(inclusion = 1 OR rank < cut, 1, 0) AS int)"
        },
    )
