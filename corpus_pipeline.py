"""Training corpus pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Every stage treats null text as empty, passes other nulls and extra columns through,
processes long texts without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbline.llm.exact_dedup import drop_exact_duplicates
from ebbline.llm.mixing import mix_sources
from ebbline.llm.queries import SOURCE_MIX, fit_toxicity_lexicon, with_piece_ids
from ebbline.llm.simhash import drop_near_duplicates
from ebbline.llm.toxicity import drop_toxic
from ebbline.plans.materialize import new_scratch_path
from ebbline.plans.sizing import spread
from ebbline.sources.tables import read_table, table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labels in ``sf_dir``. Duplicate rows get the same result."""
    return drop_toxic(spread(docs), fit_toxicity_lexicon(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per connected component of near-duplicates (SimHash distance <= 4 bits)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row 0, 1 or 2 times. Rows with no words are dropped."""
    return mix_sources(docs, SOURCE_MIX)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into SentencePiece ids with round-trip digests."""
    return with_piece_ids(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(table_path(scratch_dir, name))
        docs = read_table(spark, scratch_dir, name)
    return docs
