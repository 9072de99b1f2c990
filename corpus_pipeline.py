"""Pipeline that turns raw documents into training shards.

Each stage reads the full output of the previous stage and is materialized as Parquet, so losing an executor
recomputes at most part of one stage. All stages except the last preserve the ``documents`` schema. Null
and empty texts are dropped in the first stage, no stage truncates long texts, and every stage accepts
an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm.decontamination import find_leaks
from gaugelake.llm.frames import PassthroughFrame
from gaugelake.llm.language import fit_language_models, identify_languages
from gaugelake.llm.mixing import interleave
from gaugelake.llm.queries import SHARDS, table, build_weighted_mix
from gaugelake.llm.sharding import assign_shards
from gaugelake.llm.similarity import drop_near_duplicates
from gaugelake.runtime import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or, if any labels exist, match none of the labelled languages."""
    passthrough = PassthroughFrame(docs, text=F.col("text"))
    return passthrough.restore(
        identify_languages(passthrough.frame, fit_language_models(docs)).filter(
            ~F.col("rejected")
        )
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    passthrough = PassthroughFrame(docs, text=F.col("text"))
    return passthrough.restore(
        find_leaks(passthrough.frame, table(spark, sf_dir, "benchmark")).filter(
            ~F.col("contaminated")
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target word share. Repeated documents keep their id."""
    passthrough = PassthroughFrame(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    return passthrough.restore(build_weighted_mix(passthrough.frame).whole_documents())


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave documents for training, with repeats one ``epoch`` apart and the same source mix in every ``shard``."""
    return assign_shards(interleave(docs), SHARDS, order_col="turn", size_col="size")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
