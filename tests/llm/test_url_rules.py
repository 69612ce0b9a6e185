"""Tests for sweep-based URL rule matching against brute force. All hosts are synthetic."""

import random
import re

from riskloom.llm import key_ranges
from riskloom.llm.url_rules import apply_url_rules, create_rule_table
from tests.compare import to_sorted_rows
from tests.llm.corpus import ascii_lower, make_dataframe, with_conflicting_columns
from tests.market import frame

RULE_SCHEMA = "host string, path string, verdict string"


def reference_url_verdicts(pages, rules, default):
    for page_id, url in pages:
        url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
        )
        matching_rules = [
            (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
            for rule_host, prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(0, 0, None, default))[
            2:
        ]


def test_deeply_nested_rules_across_many_key_ranges(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "23"})
    monkeypatch.setattr(key_ranges, "_SAMPLES_PER_RANGE", 4)
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "é", ""], k=rng.randint(1, 4)))

    def random_path():
        return "/".join(["", *rng.choices(["x", "xy", "X", "😀"], k=rng.randint(0, 3))])

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    suffixes = ["", "/", "?q=/x", "#/x"]
    pages = [
        (n, f"http://{random_host()}{random_path()}{rng.choice(suffixes)}")
        for n in range(600)
    ]
    pages += [(None, "https://AB.a/x/xy")] * 300
    result_df = apply_url_rules(
        make_dataframe(spark, "pages", pages),
        frame(spark, RULE_SCHEMA, rules),
        default="block",
    )
    assert to_sorted_rows(result_df) == to_sorted_rows(
        reference_url_verdicts(pages, rules, "block")
    )


def test_edge_case_rules_and_urls(spark):
    rules = [
        ("Test", None, "block"),
        ("a.test", "/", "allow"),
        ("a.test", "/", "block"),
        ("b.test", "/", "allow"),
        ("test", "/ab", "block"),
        (None, "/", "block"),
        ("other", "/", None),
        ("other", "/", "maybe"),
    ]
    urls = [
        "x://test",
        "x://a.test/",
        "x://b.test/ab",
        "x://b.test:80/",
        "x://other/",
        "test",
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, "pages", list(enumerate([*urls, None])))
    )
    assert to_sorted_rows(
        apply_url_rules(pages_df, frame(spark, RULE_SCHEMA, rules))
    ) == [
        (0, "test", "", "test", "block"),
        (1, "a.test", "/", "a.test/", "block"),
        (2, "b.test", "/ab", "b.test/", "allow"),
        (3, "b.test:80", "/", None, "allow"),
        (4, "other", "/", None, "allow"),
        (5, "", "", None, "allow"),
        (6, "", "", None, "allow"),
    ]


def test_empty_rule_table_returns_default_verdict(spark):
    result_df = apply_url_rules(
        make_dataframe(spark, "pages", [(1, "x://a/b")]), create_rule_table(spark, {})
    )
    assert to_sorted_rows(result_df) == [(1, "a", "/b", None, "allow")]
