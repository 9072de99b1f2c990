"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame functions.

A mix consists of blocks with a fixed number of words. Blocks are allocated one at a time to the
source with the highest quotient target / (2 * blocks so far + 1). Shards are contiguous ranges of that
sequence, so every shard, and every prefix of the mix, has an integer quota per source. Each source
fills its quotas from its documents, shuffled by seed and split into blocks, and starts a new epoch
when they are exhausted.

Only the sources table, with one row per source, is ever sorted globally.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.frames import WORD_PATTERN, PassthroughFrame
from gaugelake.runtime import checkpoint, stored

# Hash buckets per source (the "lane" column), so that a large source is not processed by a single task.
_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class MixPlan:
    """Per-shard quotas and per-document allocations for a mix.

    ``quotas`` has one row per source and shard, with its number of ``blocks`` and the range ``start`` to
    ``end`` that they cover in the source's repeated word stream. ``documents`` has every input row with
    its ``size``, ``source_size``, its source's ``target``, its ``position`` in that stream, the number of
    words ``taken`` from it, and that amount rounded to the nearest number of whole ``copies``.
    """

    quotas: DataFrame
    documents: DataFrame
    source_col: str

    def whole_documents(self) -> DataFrame:
        """Repeat each document ``copies`` times, for consumers that cannot use partial documents."""
        passthrough = PassthroughFrame(
            self.documents, copy=F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        )
        return passthrough.restore(
            passthrough.frame.withColumn("copy", F.explode("copy"))
        )

    def spans(self) -> DataFrame:
        """Return the exact mix: one ``first_word`` to ``end_word`` range per document, ``epoch`` and ``shard``."""
        shard_ranges_df = self.quotas.groupBy(_key(F.col("source")).alias("key")).agg(
            F.collect_list(F.struct("shard", "start", "end")).alias("stretches")
        )
        allocation_cols = {
            name: F.col(name) for name in ("size", "source_size", "position", "taken")
        }
        passthrough = PassthroughFrame(
            self.documents, key=_key(F.col(self.source_col)), **allocation_cols
        )
        doc_start = F.col("epoch") * F.col("source_size") + F.col("position")
        first_word = F.greatest(F.col("start") - doc_start, F.lit(0))
        end_word = F.least(F.col("end") - doc_start, F.col("size"))
        overlapping_ranges = F.filter(
            "stretches",
            lambda x: F.least(x["end"], doc_start + F.col("size"))
            > F.greatest(x["start"], doc_start),
        )
        spans_df = (
            passthrough.frame.filter(F.col("taken") > 0)
            .join(shard_ranges_df, "key")
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.expr("(taken - 1) div size")))
            )
            .select("*", F.inline(overlapping_ranges))
        )
        return passthrough.restore(
            spans_df,
            epoch=F.col("epoch"),
            shard=F.col("shard"),
            first_word=first_word,
            end_word=end_word,
        )


def assign_round_robin_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``; sources sort by code point, nulls last."""
    pattern_idx = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ) % len(pattern)
    sources_df = docs.select(
        F.col(source_col).cast("string").alias("source")
    ).distinct()
    return sources_df.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in pattern]), pattern_idx)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 32,
    shards: int = 40,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep_text: bool = True,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, split by each ``source``'s ``weight`` in ``weights``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by
    weight. Null is treated as a regular source. A source with a missing or non-positive weight is
    allocated nothing, and duplicate weight entries are summed. Null and empty texts have size 0, long
    texts are not truncated and span multiple blocks, and duplicate rows are all counted. Quotient ties
    go to the source that sorts first. The mix is deterministic for a given seed, regardless of partitioning.

    The texts are scanned twice rather than materialized. With ``keep_text=False`` they are dropped from
    the result, so they are scanned and counted only once.
    """
    text = F.col(text_col).cast("string")
    passthrough = PassthroughFrame(
        docs,
        key=_key(F.col(source_col)),
        id=F.col(id_col),
        draw=F.xxhash64(F.lit(seed), F.col(id_col), text),
        size=F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        ),
    )
    sized_df = passthrough.frame if keep_text else stored(passthrough.without(text_col))
    bucketed_df = sized_df.withColumn("lane", F.pmod("draw", _NUM_BUCKETS))
    buckets_df = checkpoint(
        bucketed_df.groupBy("key", "lane").agg(F.sum("size").alias("lane_size"))
    )
    source_weights_df = weights.groupBy(_key(F.col("source")).alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = (
        buckets_df.groupBy("key")
        .agg(F.sum("lane_size").alias("source_size"))
        .join(source_weights_df, "key", "left")
    )
    quotas_df = checkpoint(
        _apportion_blocks(
            _compute_source_targets(sources_df, share, max_epochs), block_words, shards
        )
    )

    totals_df = quotas_df.filter(F.col("shard") == shards - 1).select(
        "key", "source_size", "target", "end"
    )
    buckets_df = buckets_df.withColumn(
        "lane_start",
        _exclusive_running_sum("lane_size", Window.partitionBy("key").orderBy("lane")),
    )
    position = F.col("lane_start") + _exclusive_running_sum(
        "size", Window.partitionBy("key", "lane").orderBy("draw", "id")
    )
    positioned_df = bucketed_df.join(
        buckets_df.join(totals_df, "key"), ["key", "lane"]
    ).withColumn("position", position)

    full_epochs = F.expr("end div greatest(source_size, 1)")
    cutoff_offset = F.expr("end % greatest(source_size, 1) - position")
    documents_df = passthrough.restore(
        positioned_df,
        **{name: F.col(name) for name in ("size", "source_size", "target", "position")},
        taken=full_epochs * F.col("size")
        + F.greatest(F.lit(0), F.least(cutoff_offset, F.col("size"))),
        copies=full_epochs + (2 * cutoff_offset > F.col("size")).cast("long"),
    )
    source = F.when(F.col("key") != "", F.substr("key", F.lit(2))).alias("source")
    return MixPlan(
        quotas_df.select(source, "shard", "blocks", "start", "end"),
        documents_df,
        source_col,
    )


def interleave(
    docs: DataFrame,
    row_overhead: int = 16,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add each row's ``epoch``, its ``size`` in bytes and ``turn``, a training-order sort key from 0 to 1.

    Expects the output of :meth:`MixPlan.whole_documents` and the same seed as the mix. Each source is read
    in its seeded order, epoch by epoch, so duplicate rows are one epoch apart. ``turn`` is the fraction of
    the source consumed at the row's midpoint, which gives the Sainte-Lague order for variable-size blocks.
    At any value of ``turn``, every source is therefore within half a document of that fraction of its size.
    A null or empty text has size ``row_overhead``, and long texts are never split.
    """
    text = F.col(text_col).cast("string")
    passthrough = PassthroughFrame(
        docs,
        key=_key(F.col(source_col)),
        draw=F.xxhash64(F.lit(seed), F.col(id_col), text),
        size=F.greatest(
            F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + row_overhead,
            F.lit(1),
        ),
    )
    bucketed_df = passthrough.frame.withColumn("lane", F.pmod("draw", _NUM_BUCKETS))
    source_window = Window.partitionBy("key")
    bucket_offsets_df = (
        bucketed_df.groupBy("key", "lane", "draw", "size")
        .count()
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .groupBy("key", "lane", "epoch")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "start",
            _exclusive_running_sum("size", source_window.orderBy("epoch", "lane")),
        )
        .withColumn("total", F.sum("size").over(source_window))
        .groupBy("key", "lane", "total")
        .agg(F.sort_array(F.collect_list("start")).alias("starts"))
    )
    bucket_window = Window.partitionBy("key", "lane").orderBy("draw", "size")
    copy_idx = F.row_number().over(bucket_window) - F.rank().over(bucket_window)
    positioned_df = bucketed_df.join(bucket_offsets_df, ["key", "lane"]).withColumn(
        "epoch", copy_idx
    )
    offset_in_bucket = _exclusive_running_sum(
        "size", Window.partitionBy("key", "lane", "epoch").orderBy("draw", "size")
    )
    sort_key = (
        F.get("starts", F.col("epoch")) + offset_in_bucket + F.col("size") / 2
    ) / F.col("total")
    return passthrough.restore(
        positioned_df, epoch=F.col("epoch"), size=F.col("size"), turn=sort_key
    )


def _key(source: Column) -> Column:
    """Build a null-safe join key that keeps null distinct from every source name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _exclusive_running_sum(col_name: str, window: Window) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(col_name)


def _compute_source_targets(
    sources_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute target word counts by water-filling: equal words per unit weight, capped at each source's limit.

    With sources sorted by the level at which they saturate, the candidate level for the remaining sources
    rises while sources are saturated and falls afterwards, so the solution is the maximum candidate.
    """
    global_window = Window.partitionBy()
    weight = F.col("weight")
    saturation_window = Window.orderBy(
        F.try_divide("limit", "weight").asc_nulls_last(), "key"
    )
    remaining_words = share * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum("limit", saturation_window)
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return (
        sources_df.withColumn(
            "weight",
            F.when((weight > 0) & (weight < float("inf")), weight).otherwise(0.0),
        )
        .withColumn(
            "limit", F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
        )
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target",
            F.least(
                F.col("limit").cast("double"),
                weight * F.max("level").over(global_window),
            ),
        )
        .select("key", "source_size", "limit", "target")
    )


def _apportion_blocks(
    targets_df: DataFrame, block_words: int, shards: int
) -> DataFrame:
    """Compute the number of blocks for each source and shard.

    Rounding the exact shares is off by at most half a block per source. At any shard boundary, all but
    about two blocks per source are therefore guaranteed, and only the remaining ones are ranked by quotient.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")

    def rounded_share(total_blocks: Column) -> Column:
        return F.greatest(
            F.floor(F.try_divide("target", "words") * total_blocks + 0.5), F.lit(0)
        )

    quotient = F.when(
        F.col("block") > F.col("certain"), F.col("target") / (2 * F.col("block") - 1)
    )
    rank = F.row_number().over(shard_window.orderBy(quotient.desc_nulls_last(), "key"))
    unallocated_blocks = F.col("house") - F.sum(
        F.when(quotient.isNull(), F.col("certain"))
    ).over(shard_window)
    prev_cumulative_blocks = F.lag("won", 1, 0).over(
        Window.partitionBy("key").orderBy("shard")
    )
    return (
        targets_df.withColumns(
            {
                "words": F.sum("target").over(global_window),
                "doubt": F.count("*").over(global_window) / 2 + 1,
            }
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .withColumn(
            "house",
            F.expr(
                f"cast(round(words / {block_words}) as long) * (shard + 1) div {shards}"
            ),
        )
        .withColumn("certain", rounded_share(F.col("house") - F.col("doubt")))
        .withColumn(
            "block",
            F.explode(
                F.sequence("certain", rounded_share(F.col("house") + F.col("doubt")))
            ),
        )
        .withColumn("wins", quotient.isNotNull() & (rank <= unallocated_blocks))
        .groupBy("key", "shard", "source_size", "limit", "target")
        .agg((F.min("certain") + F.count_if("wins")).alias("won"))
        .withColumn("blocks", F.col("won") - prev_cumulative_blocks)
        .withColumn(
            "start",
            F.least((F.col("won") - F.col("blocks")) * block_words, F.col("limit")),
        )
        .withColumn("end", F.least(F.col("won") * block_words, F.col("limit")))
    )
