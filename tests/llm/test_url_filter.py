"""Test the range join against brute-force matching of every rule to every URL. All hosts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shiprisk.llm import queries
from shiprisk.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from shiprisk.sources.tables import create_local_df
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    get_physical_plan,
    add_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_same_rows,
    rows,
    session_settings,
)

NO_RULE_MATCH = (None, ALLOW)
EDGE_CASE_URLS = {
    None: ("", "", *NO_RULE_MATCH),
    "": ("", "", *NO_RULE_MATCH),
    "example.net/en/": ("", "", *NO_RULE_MATCH),
    "http://example.net": ("example.net", "", *NO_RULE_MATCH),
    "http://example.net?q=/en/": ("example.net", "", *NO_RULE_MATCH),
    "://NET/": ("net", "/", "net/", BLOCK),
    "https://WWW.Éxample.NET/EN/x#/en/": ("www.Éxample.net", "/EN/x", "net/", BLOCK),
    "https://a.b.example.net/en/1?next=http://org/fr/": (
        "a.b.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "https://example.net/en": ("example.net", "/en", "net/", BLOCK),
    "https://example.net:8080/en/": ("example.net:8080", "/en/", *NO_RULE_MATCH),
    "https://planet/": ("planet", "/", *NO_RULE_MATCH),
    "https://example.net./": ("example.net.", "/", *NO_RULE_MATCH),
    "https://x..org/fr/\n"
    + "y" * 100_000: ("x..org", "/fr/\n" + "y" * 100_000, "org/fr/", ALLOW),
    "file:///de/": ("", "/de/", *NO_RULE_MATCH),
}


def pages(spark, records):
    return create_local_df(spark, records, "page_id bigint, url string").coalesce(3)


def test_handles_edge_case_and_duplicate_urls(spark):
    records = [*enumerate(EDGE_CASE_URLS), (5, "://NET/"), (None, "://NET/")]
    pages_df = add_conflicting_columns(
        pages(spark, records), "host", "key", "verdict", "range"
    )
    verdicts_df = apply_url_rules(pages_df, create_rule_table(spark, queries.URL_RULES))
    assert_same_rows(
        rows(verdicts_df), [(page_id, *EDGE_CASE_URLS[url]) for page_id, url in records]
    )


def test_handles_tied_conflicting_and_incomplete_rules(spark):
    rules = [
        ("a.b", "/", ALLOW),
        ("b", "/cd", BLOCK),
        ("C", None, ALLOW),
        ("c", "", BLOCK),
        (None, "/", BLOCK),
    ]
    urls = enumerate(["x://a.b/cd", "x://c", "x://d/"])
    verdicts_df = apply_url_rules(
        pages(spark, urls),
        create_rule_table(spark, [*rules, ("d", "/", None)]),
        default="review",
    )
    assert rows(verdicts_df.orderBy("page_id"), "rule", "verdict") == [
        ("a.b/", ALLOW),
        ("c", BLOCK),
        (None, "review"),
    ]


def test_nested_rules_apply_across_ranges_and_skewed_host_spans_partitions(spark):
    rng = random.Random(3)

    def generate_host_path(depth):
        labels = rng.choices(["a", "ab", "a-b", "b"], k=rng.randint(1, depth))
        return ".".join(labels), "/" + "".join(
            rng.choices("xy/", k=rng.randrange(depth))
        )

    rules = [
        (*host_path, rng.choice([ALLOW, BLOCK]))
        for host_path in sorted({generate_host_path(3) for _ in range(80)})
    ]
    host_paths = [
        generate_host_path(5) if page_id % 2 else ("a.b.a", "/x")
        for page_id in range(2000)
    ]
    expected = []
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            (h, p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        ranked_rules = [
            (len(h + p), len(h), h + p, verdict) for h, p, verdict in matching_rules
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(ranked_rules, default=(0, 0, *NO_RULE_MATCH))[2:],
            )
        )

    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        verdicts_df = apply_url_rules(
            pages(spark, enumerate(f"x://{h}{p}" for h, p in host_paths)),
            create_rule_table(spark, rules),
        )
        actual = rows(verdicts_df, "*", F.spark_partition_id())
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 3
    assert not re.search("Broadcast|Cartesian", get_physical_plan(verdicts_df))


def test_handles_empty_pages_or_rules(spark):
    assert (
        rows(
            apply_url_rules(
                pages(spark, []), create_rule_table(spark, queries.URL_RULES)
            )
        )
        == []
    )
    assert rows(
        apply_url_rules(pages(spark, [(1, "x://net/")]), create_rule_table(spark, []))
    ) == [(1, "net", "/", *NO_RULE_MATCH)]


def test_sample_pages_match_sql(spark, sample_data):
    assert_matches_corpus_sql(
        queries.url_verdicts(spark, sample_data), sample_data, queries.URL_VERDICTS_SQL
    )
