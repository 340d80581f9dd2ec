"""Predefined corpus queries over a directory of ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.embedding_dedup import find_near_duplicate_vectors
from ebbline.llm.exact_dedup import find_exact_duplicates
from ebbline.llm.html_extraction import extract_main_text
from ebbline.llm.language import identify_languages, fit_language_profiles
from ebbline.llm.mixing import MixSettings, allocate_copies
from ebbline.llm.piece_model import load_piece_model, tokenizer_file
from ebbline.llm.pieces import encode_texts
from ebbline.llm.sharding import file_layout, read_shards, reshard, text_size
from ebbline.llm.simhash import find_near_duplicates
from ebbline.llm.tasks import column
from ebbline.llm.token_lengths import length_histogram, with_suffix_sums
from ebbline.llm.toxicity import Lexicon, score_toxicity
from ebbline.llm.toxicity_training import learn_lexicon
from ebbline.plans.materialize import new_scratch_path
from ebbline.plans.sizing import spread
from ebbline.sources.tables import read_table, table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
SOURCE_MIX = MixSettings(weights=(5, 2, 1), budget=1.5, max_copies=2)
SHARDS = 24

# DuckDB SQL equivalent of ``exact_duplicate_groups``.
EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare FROM documents)
"""


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(
        spread(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    )
    return pages.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and its component's smallest id (Hamming distance <= 4)."""
    components = find_near_duplicates(
        spread(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    )
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    groups = find_exact_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 75% of the labels."""
    docs = spread(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    scored = score_toxicity(docs, fit_toxicity_lexicon(spark, sf_dir))
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    allocations = allocate_copies(read_table(spark, sf_dir, "documents"), SOURCE_MIX)
    return allocations.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "inclusion"
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's edges (cosine similarity >= 0.9) and the smallest id in its connected component."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each token length, return the document count, quantile and tokens retained at that context length."""
    docs = spread(read_table(spark, sf_dir, "documents").select("text"))
    return with_suffix_sums(length_histogram(docs, tokenizer_file(BYTE_VOCABULARY)))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reshard the corpus into 24 shards of equal byte size and read back each document's shard and slot."""
    old_layout = file_layout(spark, table_path(sf_dir, "documents"))
    new_layout = reshard(
        spark, old_layout, [1] * SHARDS, new_scratch_path(spark, "shards")
    ).layout
    return read_shards(spark, new_layout).select(
        "row.doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return with_piece_ids(
        spread(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    ).drop("ids")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with profiles trained on 80% of the corpus."""
    docs = spread(
        read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    )
    is_holdout = _in_fold(0, 5)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def fit_toxicity_lexicon(spark: SparkSession, sf_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the labelled documents, excluding the 25% holdout set."""
    docs = spread(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return learn_lexicon(
        docs, read_table(spark, sf_dir, "labels").filter(~_is_toxicity_holdout())
    )


def with_piece_ids(docs: DataFrame) -> DataFrame:
    """Replace the text column with ``ids`` and ``n_tokens``, plus digests for auditing the ids and decoded text."""
    encoded = encode_texts(
        docs,
        load_piece_model(tokenizer_file(PIECE_MODEL)),
        decoded_col="decoded_sha256",
    )
    audit_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": F.sha2("decoded_sha256", 256),
    }
    passthrough_cols = map(column, encoded.drop(*audit_cols).columns)
    return encoded.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in audit_cols.items())
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, 4)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
