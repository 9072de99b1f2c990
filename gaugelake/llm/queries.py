"""Queries that apply each corpus operator to a folder of Parquet tables, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm.copies import mark_exact_duplicates
from gaugelake.llm.decontamination import find_leaks
from gaugelake.llm.infilling import fill_in_middle, restore_original_text
from gaugelake.llm.language import fit_language_models, identify_languages
from gaugelake.llm.mixing import MixPlan, mix_sources, assign_round_robin_weights
from gaugelake.llm.resampling import select_top_scored, fit_importance, score_importance
from gaugelake.llm.search import build_index, quantize, top_k
from gaugelake.llm.sharding import assign_shards
from gaugelake.llm.similarity import cluster_near_duplicates
from gaugelake.llm.substrings import remove_duplicate_substrings
from gaugelake.llm.toxicity import fit_toxicity, score_toxicity
from gaugelake.llm.urls import apply_url_rules, build_validity_intervals
from gaugelake.llm.warc import Archive, header_field, payload_digest
from gaugelake.runtime import new_scratch_path

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% holdout split, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def build_weighted_mix(docs: DataFrame, keep_text: bool = True) -> MixPlan:
    """Plan a mix the size of the corpus, with round-robin source weights 5, 2, 1 and at most three epochs."""
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(
        docs, weights, share=1.0, max_epochs=3, shards=SHARDS, keep_text=keep_text
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using models trained without the holdout split."""
    docs = table(spark, folder, "documents").select(
        "doc_id", is_held_out().alias("held_out"), "text", "lang"
    )
    return identify_languages(
        docs, fit_language_models(docs.filter(~F.col("held_out")))
    ).drop("text", "lang")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all duplicated 35-word passages and return word counts and a digest of each remaining text."""
    deduplicated_df = remove_duplicate_substrings(
        table(spark, folder, "documents").select("doc_id", "text"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new archive and return the metadata of the reconstructed WARC records."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.store_pages(table(spark, folder, "pages"), min_revisit_bytes=0)
    header = F.col("warc_header")
    content = F.col("content")
    return archive.records().select(
        header_field(header, "WARC-Page-ID").cast("long").alias("page_id"),
        F.length(content).cast("long").alias("payload_bytes"),
        payload_digest(content).alias("payload_digest"),
        header_field(header, "WARC-Type").alias("record_type"),
        header_field(header, "WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, quantized in steps of 1/256."""
    vectors = table(spark, folder, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_k(build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by size in bytes."""
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32")
    sharded_df = assign_shards(
        table(spark, folder, "documents").select("doc_id", "text", checksum), SHARDS
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def url_verdicts(captures: DataFrame, list_entries: DataFrame) -> DataFrame:
    """Evaluate each capture against the URL list entries that were in effect at its fetch time."""
    return apply_url_rules(captures, build_validity_intervals(list_entries))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that the weighted mix takes from each document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed_df = build_weighted_mix(docs, keep_text=False).documents
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, using a model trained without the holdout labels."""
    docs = table(spark, folder, "documents").select(
        "doc_id", is_held_out().alias("held_out"), "text"
    )
    model = fit_toxicity(docs, table(spark, folder, "labels").filter(~is_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted", F.size("clauses").alias("n_clauses")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard >= 0.8 over 5-word shingles."""
    return cluster_near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item IDs and maximum overlap with an item."""
    leaks_df = find_leaks(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    max_overlap = F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0))
    return leaks_df.select(
        "doc_id",
        "contaminated",
        F.col("leaks.item_id").alias("item_ids"),
        max_overlap.alias("overlap"),
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and the restored text."""
    examples_df = fill_in_middle(
        table(spark, folder, "documents").select("doc_id", "text"), 50, 80, seed=42
    )
    output, form = F.col("output"), F.col("form")
    digests = F.sha2(output, 256).alias("output_sha256"), F.sha2(
        restore_original_text(output, form), 256
    ).alias("restored_sha256")
    return examples_df.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word-based importance weight against the benchmark, and its rank if in the 10% sample."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored_df = score_importance(
        docs, fit_importance(docs, table(spark, folder, "benchmark")), seed=2024
    )
    ranked_df = select_top_scored(scored_df.drop("text"), percent=10, min_words=20)
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark exact duplicates, ignoring whitespace, with the ID of the document to keep and the group size."""
    return mark_exact_duplicates(
        table(spark, folder, "documents").select("doc_id", "text")
    )
