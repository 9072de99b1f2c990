"""Tests that captures are evaluated against the URL rules in effect at fetch time. All hosts and lists are synthetic."""

from __future__ import annotations

import random
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from gaugelake.llm import queries
from gaugelake.llm.addresses import host_labels
from gaugelake.llm.urls import apply_url_rules, build_validity_intervals
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import assert_columns_preserved, table, with_conflicting_columns
from tests.samples import at_minute

ENTRIES_SCHEMA = "list_name string, pattern string, action string, changed_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def with_timestamps(rows):
    return [
        (*row[:-1], None if row[-1] is None else at_minute(row[-1])) for row in rows
    ]


def evaluate_captures(spark, entries, captures):
    intervals_df = build_validity_intervals(
        table(spark, ENTRIES_SCHEMA, with_timestamps(entries))
    )
    return apply_url_rules(
        with_conflicting_columns(
            table(spark, CAPTURES_SCHEMA, with_timestamps(captures)),
            "at",
            "rule",
            "Pattern",
        ),
        intervals_df,
    )


def test_builds_validity_intervals_from_change_log(spark):
    change_log = [
        ("block", 0),
        ("block", 0),
        ("block", 5),
        ("remove", 10),
        ("allow", 20),
        ("block", 20),
        ("allow", 30),
    ]
    entries = [("l", "HTTP://A.example./x/", *change) for change in change_log]
    entries += [
        ("l", "b.example", "block", None),
        ("l", None, "block", 0),
        ("l", "/x", "block", 0),
        ("l", "c.example", "ban", 0),
    ]
    expected = [
        ("block", at_minute(0), at_minute(10)),
        ("block", at_minute(20), at_minute(30)),
        ("allow", at_minute(30), None),
    ]
    assert_same_rows(
        build_validity_intervals(
            table(spark, ENTRIES_SCHEMA, with_timestamps(entries))
        ),
        [("l", "a.example/x", *interval) for interval in expected]
        + [("l", "b.example", "block", None, None)],
    )


def test_verdicts_match_known_cases(spark):
    entries = [
        ("spam", "bad.example", "block", 10),
        ("spam", "bad.example", "remove", 20),
        ("appeals", "bad.example/help", "allow", 15),
        ("appeals", "both.example", "allow", 0),
        (None, "both.example", "block", 0),
        ("spam", "0.0.1", "block", 0),
        ("spam", "10.0.0.2", "block", 0),
    ]
    blocked = [
        ("http://bad.example", 10),
        ("https://user@WWW.Bad.Example.:8080/a?b#c", 19),
        ("bad.example/help", 14),
        ("http://bad.example/helpful", 15),
        ("http://bad.example/" + "deep/" * 100_000, 12),
        ("http://both.example/", None),
        ("http://both.example/", None),
        ("http://10.0.0.2/", 1),
    ]
    allowed = [
        ("http://bad.example", 9),
        ("http://bad.example", 20),
        ("http://bad.example", None),
        (None, 12),
        ("", 12),
    ]
    allowed += [
        ("http://notbad.example", 12),
        ("http://ok.example/?u=bad.example", 12),
        ("http://bad.example@ok.example", 12),
    ]
    allowed += [("http://m.bad.example/help/me", 15), ("http://10.0.0.1/", 1)]
    result_df = evaluate_captures(spark, entries, blocked + allowed)
    expected = [(*row, True) for row in with_timestamps(blocked)] + [
        (*row, False) for row in with_timestamps(allowed)
    ]
    assert_same_rows(result_df.select("url", "fetched_at", "blocked"), expected)
    assert_columns_preserved(result_df)


def test_verdicts_match_change_log_replay_with_skewed_host(spark, crowded):
    rng = random.Random(0)
    hosts = ["hot.example"] * 4 + ["a.hot.example", "cold.example"]
    paths = ["", "/x", "/x/y", "/z"]
    actions = ["allow", "block", "remove"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(actions),
            rng.randrange(40),
        )
        for _ in range(90)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(45)) for _ in range(300)
    ]

    def is_blocked(host: str, path: str, fetched_at: int) -> bool:
        latest_actions = {
            (list_name, pattern): action
            for list_name, pattern, action, changed_at in sorted(
                entries, key=lambda e: (e[3], e[2])
            )
            if changed_at <= fetched_at
        }
        matching_rules = []
        for (_, pattern), action in latest_actions.items():
            domain, slash, prefix = pattern.partition("/")
            if (
                action != "remove"
                and f".{host}".endswith(f".{domain}")
                and f"{path}/".startswith(f"{slash}{prefix}/")
            ):
                matching_rules.append((domain.count("."), pattern.count("/"), action))
        return bool(matching_rules) and max(matching_rules)[2] == "block"

    result_df = evaluate_captures(
        spark,
        entries,
        [(f"http://{host}{path}", minute) for host, path, minute in captures],
    )
    expected = [
        (f"http://{host}{path}", at_minute(minute), is_blocked(host, path, minute))
        for host, path, minute in captures
    ]
    assert_same_rows(result_df.select("url", "fetched_at", "blocked"), expected)


def test_handles_empty_inputs(spark):
    assert_same_rows(
        evaluate_captures(spark, [], [("http://a.example/", 0)]).select(
            "blocked", "pattern"
        ),
        [(False, None)],
    )
    assert evaluate_captures(spark, [("l", "a.example", "block", 0)], []).count() == 0


def test_url_normalization_prevents_blocklist_bypass(spark):
    patterns = [
        "bad.example",
        "ok.example/adult",
        "xn--bcher-kva.example",
        "例え.example/a%20b+c",
        "ok.example/%2541",
    ]
    blocked = [
        "http://b%61d.example/",
        "http://bad.example\\@good.example/",
        "http:\\\\bad。example",
        "http:/ba\td.example",
        "http://ok.example/%61dult/x",
        "http://ok.example/x/../adult/y",
        "http://ok.example/../%2e/x/%2E%2e/adult/100%",
        "http://BÜCHER.example/",
        "http://xn--r8jz45g.example/a b%2Bc",
        "http://ok.example/%2541",
    ]
    allowed = [
        "http://ok.example/adult/../x",
        "http://good.example\\@bad.example/",
        "http://ok.example/%41",
        "%",
        "%ff",
    ]
    result_df = evaluate_captures(
        spark,
        [("l", pattern, "block", 0) for pattern in patterns],
        [(url, 1) for url in blocked + allowed],
    )
    assert_same_rows(
        result_df.select("url", "blocked"),
        [(url, url in blocked) for url in blocked + allowed],
    )


def test_punycode_decoding_matches_python_codec(spark):
    rng = random.Random(5)
    labels = [
        "".join(rng.choices("ab1-éüжя例えテ😀", k=rng.randint(0, 9)))
        + rng.choice("éж例😀")
        for _ in range(300)
    ]
    malformed = ["xn--", "xn--" + "9" * 58 + "a", "xn--a-" + "z" * 100]
    hosts = [f"xn--{label.encode('punycode').decode()}" for label in labels] + malformed
    result_df = table(spark, "url string", zip(hosts)).select(
        host_labels(F.col("url"))[0]
    )
    assert_same_rows(result_df, zip(labels + malformed))


def test_full_crawl_uses_rules_in_effect_at_fetch_time(spark, medium_folder):
    urls = [
        url
        for (url,) in collect_rows(
            queries.table(spark, medium_folder, "pages").select("url")
        )
    ]
    captures = [(url, i % 90) for i, url in enumerate(urls)]
    blocked_hosts = sorted({urlsplit(url).hostname for url in urls})[::3]
    entries = [
        ("l", host, *change)
        for host in blocked_hosts
        for change in (("block", 30), ("remove", 60))
    ]
    result_df = queries.url_verdicts(
        table(spark, CAPTURES_SCHEMA, with_timestamps(captures)),
        table(spark, ENTRIES_SCHEMA, with_timestamps(entries)),
    )
    blocked_suffixes = tuple(f".{host}" for host in blocked_hosts)
    expected = [
        (
            url,
            30 <= minute < 60
            and f".{urlsplit(url).hostname}".endswith(blocked_suffixes),
        )
        for url, minute in captures
    ]
    assert_same_rows(result_df.select("url", "blocked"), expected)
    assert any(blocked for _, blocked in expected)
