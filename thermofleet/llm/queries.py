"""Predefined reports that run the operators on a directory of tables, given `(spark, data_dir)`.

The tables are `<data_dir>/<name>.parquet`: `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
Reports that train a model hold out a fixed fraction of the ids and flag them with `held_out`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.llm import (
    copied_words,
    decontamination,
    jaccard,
    language_id,
    language_model,
    mixing,
    quality,
    repeated_bytes,
    toxicity,
    vector_search,
)
from thermofleet.session import tune

THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the library's session defaults and read a Parquet table from `data_dir`."""
    tune(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the given documents, excluding held-out labels."""
    return toxicity.fit(
        documents, read_table(spark, data_dir, "labels").where(~_is_held_out(4, 2))
    )


def mix_targets(documents: DataFrame) -> DataFrame:
    """Compute source targets for a 1.5x word budget, weighted 3:1:2 and capped at 2x per source."""
    return mixing.source_targets(documents, SOURCE_WEIGHTS, MIX_BUDGET, MAX_REPEATS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans, holding out 25% of labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score(documents, toxicity_model(spark, documents, data_dir))
    return scored.select("doc_id", _is_held_out(4, 2), "score", _predicted(), "spans")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.fit(documents.where(~_is_held_out(4, 2)))
    return language_id.identify(documents, model).select(
        "doc_id",
        _is_held_out(4, 2),
        F.col("nearest_language").alias("lang_pred"),
        F.col("cosine").alias("score"),
        (F.col("language") == language_id.UNDETERMINED).alias("rejected"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, holding out 20% of labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(5, 0))
    scored = quality.score(documents, quality.fit(documents, labels))
    return scored.select(
        "doc_id", _is_held_out(5, 0), "score", _predicted(), "weakest_term"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by keeping only the first copy of 100-byte strings."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_bytes.remove_repeats(documents).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word n-gram overlap with benchmark items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.8 over five-word shingles."""
    groups = jaccard.similar_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix defined by `mix_targets`."""
    documents = read_table(spark, data_dir, "documents")
    plan = mixing.plan_copies(documents, mix_targets(documents))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and unigram baseline, holding out 10% of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = language_model.fit(documents.where(~_is_held_out(10, 0)))
    return language_model.score(documents, model).select(
        "doc_id",
        _is_held_out(10, 0),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of those with an id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"))
    return neighbours.withColumnRenamed("distance", "score")


def copied_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document by dropping 50-grams found in an earlier document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return copied_words.remove_copies(documents).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _predicted() -> Column:
    return (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
