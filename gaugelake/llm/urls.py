"""Point-in-time filtering of captures against URL blocklists and allowlists, using only DataFrame functions.

A list is a changelog of timestamped entries, each of which blocks, allows or removes a pattern. The
changelog is converted to validity intervals, and an as-of join matches each capture to the intervals
active at fetch time, so a domain that changed ownership is evaluated by the rules that applied then.

A pattern is a host with an optional path, such as ``example.com`` or ``example.com/forum``. It also matches
the host's subdomains and everything under the path. Each URL is expanded into its host suffixes and
path prefixes, so the lookup is an equi-join and no URL is compared against an entire list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.addresses import host_labels, path_segments
from gaugelake.llm.frames import PassthroughFrame
from gaugelake.operators.reshape import with_columns_evaluated_once
from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import measure

# Timestamps are compared as epoch microseconds, with these sentinels for an unbounded start and end.
_ALWAYS, _OPEN = -(2**63), 2**63 - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``list_name``, ``pattern``, ``action`` and ``changed_at`` rows to ``valid_from``/``valid_to`` intervals.

    The action is ``block``, ``allow`` or ``remove``, and applies until the same list records a different action
    for that pattern. Intervals include their start but not their end, and null means unbounded. An entry
    with a null timestamp has no lower bound. For equal timestamps, the precedence is remove, block, allow.
    Duplicate entries have no effect, and entries without a host or a known action are ignored.
    """
    pattern_parts = {
        "labels": host_labels(F.col("pattern")),
        "segments": path_segments(F.col("pattern")),
    }
    labels, segments = map(F.col, pattern_parts)
    history_window = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    changes = with_columns_evaluated_once(
        entries.select("list_name", "pattern", "action", "changed_at"), **pattern_parts
    ).select(
        F.col("list_name").cast("string").alias("list_name"),
        F.when(F.size(labels) > 0, _key(labels, segments)).alias("pattern"),
        F.lower("action").alias("action"),
        F.col("changed_at").cast("timestamp").alias("changed_at"),
    )
    return (
        changes.filter(
            F.col("pattern").isNotNull()
            & F.col("action").isin("allow", "block", "remove")
        )
        .groupBy("list_name", "pattern", "changed_at")
        .agg(F.max("action").alias("action"))
        .withColumn("before", F.lag("action").over(history_window))
        .filter(~F.col("action").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("changed_at").over(history_window))
        .filter(F.col("action") != "remove")
        .select(
            "list_name",
            "pattern",
            "action",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def apply_url_rules(
    captures: DataFrame,
    intervals: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` to each capture, plus the ``list_name``, ``pattern`` and ``valid_from`` of the winning rule.

    Among the matching rules active at fetch time, the longest host wins, then the longest path, then
    block over allow, then the list name that sorts last. Hosts are case-insensitive, paths are
    case-sensitive, and the query and fragment are ignored. Escapes, backslashes, dot segments and
    Punycode are normalized first, in URLs of any length. A capture with no matching rule or no host
    is not blocked. A capture with a null fetch time is evaluated against the current lists. Duplicate
    rows are preserved and get the same result.
    """
    host = F.substring_index("pattern", "/", 1)
    depths = F.size(F.split(host, r"\.")), F.size(F.split("pattern", "/")) - 1
    rules = measure(
        intervals.select(
            "pattern",
            F.coalesce(F.unix_micros("valid_from"), F.lit(_ALWAYS)).alias("since"),
            F.coalesce(F.unix_micros("valid_to"), F.lit(_OPEN)).alias("until"),
            F.struct(
                depths[0].alias("labels"),
                depths[1].alias("segments"),
                "action",
                "list_name",
                "pattern",
                "valid_from",
            ).alias("rule"),
        ),
        labels=F.max("rule.labels"),
        segments=F.max("rule.segments"),
    )
    # Truncate URLs to the maximum pattern depth, since deeper labels and segments cannot affect a match.
    max_labels = rules.facts["labels"] or 1
    max_segments = rules.facts["segments"] or 0
    fetch_micros = F.coalesce(
        F.unix_micros(F.col(time_col).cast("timestamp")), F.lit(_OPEN - 1)
    )
    passthrough = PassthroughFrame(captures, url=F.col(url_col), at=fetch_micros)
    parsed_urls = with_columns_evaluated_once(
        passthrough.frame,
        labels=F.reverse(F.slice(F.reverse(host_labels(F.col("url"))), 1, max_labels)),
        segments=F.slice(path_segments(F.col("url")), 1, max_segments),
    )
    join_keys = ["labels", "segments", "at"]
    host_suffixes = F.transform(
        "labels", lambda _, i: F.slice("labels", i + 1, max_labels)
    )
    path_prefixes = F.transform(
        F.sequence(F.lit(0), F.size("segments")),
        lambda depth: F.slice("segments", 1, depth),
    )
    candidate_patterns = F.flatten(
        F.transform(
            host_suffixes,
            lambda suffix: F.transform(
                path_prefixes, lambda prefix: _key(suffix, prefix)
            ),
        )
    )
    candidates = (
        parsed_urls.select(*join_keys)
        .distinct()
        .withColumn("pattern", F.explode(candidate_patterns))
    )
    winning_rules = (
        lookup_join(candidates, rules, ["pattern"], "inner")
        .filter((F.col("since") <= F.col("at")) & (F.col("at") < F.col("until")))
        .groupBy(*join_keys)
        .agg(F.max("rule").alias("rule"))
    )
    return passthrough.restore(
        lookup_join(parsed_urls, winning_rules, join_keys),
        blocked=F.col("rule.action").eqNullSafe("block"),
        **{
            name: F.col("rule")[name] for name in ("list_name", "pattern", "valid_from")
        },
    )


def _key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
