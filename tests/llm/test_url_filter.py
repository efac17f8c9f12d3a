"""Test URL filtering: rules take precedence, then learned templates block host sections labelled bad.

All URLs are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, create_df, collect_tuples
from wellcast.llm import jobs, jobs_sql
from wellcast.llm.path_templates import TreeSettings
from wellcast.llm.url_filter import UrlRule, classify_urls, learn_url_templates
from wellcast.operators import skew
from wellcast.session import session_setting

PAGES_SCHEMA = "url string, is_bad boolean, host int, node string"

# URL pattern for each section -> (total pages, pages labelled bad).
SECTIONS = {
    "http://a.test/news/{}/story.html": (200, 8),
    "http://a.test/sport/{}": (200, 12),
    "http://a.test/ads/{}/click": (40, 40),
    "http://a.test/promo/{}/click": (40, 38),
    "http://b.test/ads/{}/click": (40, 1),
    "http://b.test/{:08x}aaaabbbbcccc/profile": (60, 2),
    "http://c.test/{}/tags": (50, 49),
    "http://c.test/{}/text": (150, 3),
    "http://d.test/once/{}/x/y": (2, 2),
}


def create_pages_df(spark, urls):
    return create_df(
        spark, [{"url": url, "host": 1, "node": "x"} for url in urls], PAGES_SCHEMA
    )


def learn(spark):
    rows = [
        {"url": pattern.format(i), "is_bad": i < bad_count}
        for pattern, (page_count, bad_count) in SECTIONS.items()
        for i in range(page_count)
    ]
    rows += [
        {"url": url}
        for url in (None, "", "http://a.test", "http://e.test/unlabelled/1")
    ]
    return learn_url_templates(create_df(spark, rows, PAGES_SCHEMA), F.col("is_bad"))


@pytest.fixture(scope="module")
def tree(spark):
    return learn(spark)


UNSEEN_URL_VERDICTS = {
    "http://a.test/ads/777777/click": ("block", "a.test/(ads|1 more)/*/*"),
    "http://a.test/promo/5/other/deeper": ("block", "a.test/(ads|1 more)/*/*"),
    "http://a.test/news/9999/story.html": ("allow", "a.test/(news|1 more)/*/*"),
    "http://a.test/unheard/1": ("allow", "a.test"),
    "http://b.test/ads/777777/click": ("allow", "b.test/*/*/*"),
    "http://c.test/424242/tags": ("block", "c.test/*/tags"),
    "http://c.test/424242/text": ("allow", "c.test/*/text"),
    "http://c.test/424242": ("allow", "c.test/*"),
    "http://d.test/once/3/x/y": ("allow", "d.test/*/*/*/*"),
    "http://e.test/unlabelled/2": ("allow", "e.test/*/*"),
    "http://new.test/ads/1/click": ("allow", None),
}


def collect_verdicts(spark, tree):
    classified_df = classify_urls(create_pages_df(spark, UNSEEN_URL_VERDICTS), tree)
    return {row.url: (row.verdict, row.template) for row in classified_df.collect()}


def test_templates_generalise_per_host_and_require_min_support(spark, tree):
    assert collect_verdicts(spark, tree) == UNSEEN_URL_VERDICTS


def test_verdicts_are_unchanged_when_tree_exceeds_broadcast_threshold(
    spark, tree, monkeypatch
):
    skew_overrides = {
        "BROADCAST_BYTES": 0,
        "HOT_KEY_ROWS": 2,
        "PIECE_ROWS": 1,
        "PROBE_FRACTION": 1.0,
    }
    for name, value in skew_overrides.items():
        monkeypatch.setattr(skew, name, value)
    assert collect_verdicts(spark, tree) == UNSEEN_URL_VERDICTS


def test_blocks_small_bad_section_of_high_volume_host(spark):
    page_id = F.col("id")
    benign_section = F.get(
        F.lit(["news", "sport", "shop", "help"]), (page_id % 4).cast("int")
    )
    section = F.when(page_id < 900, "casino").otherwise(benign_section)
    url = F.format_string("http://hot.test/%s/%d", section, page_id)
    pages_df = spark.range(1_000_000).withColumn("url", url)
    tree = learn_url_templates(pages_df, (page_id < 900) | (page_id % 80 < 12))
    blocked_df = classify_urls(pages_df, tree).filter("verdict = 'block'")
    assert collect_tuples(blocked_df.groupBy("template").count()) == [
        ("hot.test/casino/*", 900)
    ]


def test_node_splits_thousands_of_equal_sized_children_by_label(spark):
    user_id = F.col("id") % 3_000
    username = F.translate(F.format_string("%04d", user_id), "0123456789", "klmnopqrst")
    url = F.format_string("http://hot.test/user/%s", username)
    pages_df = spark.range(60_000).withColumn("url", url)
    classified_df = classify_urls(
        pages_df, learn_url_templates(pages_df, user_id < 1_500)
    )
    assert collect_tuples(
        classified_df.groupBy(user_id < 1_500, "verdict", "template").count()
    ) == [
        (False, "allow", "hot.test/*/(lpkk|1499 more)", 30_000),
        (True, "block", "hot.test/*/(kkkk|1499 more)", 30_000),
    ]


def test_distinguishes_paths_that_differ_only_beyond_max_depth(spark):
    make_deep_url = "http://a.test/one//two/three/{}/{}/".format
    rows = [
        {"url": make_deep_url(i, suffix), "is_bad": suffix == "print"}
        for i in range(40)
        for suffix in ("print", "read")
    ]
    shallow_settings = TreeSettings(depth=2)
    tree = learn_url_templates(
        create_df(spark, rows, PAGES_SCHEMA), F.col("is_bad"), settings=shallow_settings
    )
    classified_df = classify_urls(
        create_pages_df(spark, [make_deep_url(99, "print"), make_deep_url(99, "read")]),
        tree,
    )
    assert collect_tuples(classified_df, "verdict", "template") == [
        ("allow", "a.test/*/two/three/{n}/read"),
        ("block", "a.test/*/two/three/{n}/print"),
    ]


def test_skewed_url_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    site_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    pages_df = spark.range(120_000).withColumn(
        "url", F.format_string("http://s%d.test/", site_id)
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        classified_df = classify_urls(
            pages_df, learn_url_templates(pages_df, F.lit(False))
        )
        partition_sizes = (
            classified_df.groupBy(F.spark_partition_id())
            .agg(F.count("template"))
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes)
        == 120_000
        > 5 * max(size for _, size in partition_sizes)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tree):
    long_path = "/x" * 50_000
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/É?x#y": (
            "www.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        "x://example.org/en/12#a?b": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "x://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "x://É.org?u=y://a.com/de/": ("É.org", "", None, "allow"),
        "x://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        f"x://a.net{long_path}": ("a.net", long_path, None, "allow"),
        "x://a.test/ads/1/click": ("a.test", "/ads/1/click", "test/ads", "allow"),
    }
    rules = [
        *jobs.URL_RULES,
        UrlRule("allow", "test", "/ads"),
        UrlRule("allow", "com", "/de/"),
    ]
    rows = classify_urls(create_pages_df(spark, [*expected] * 2), tree, rules).collect()
    assert [row.node for row in rows] == ["x"] * 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_job_applies_url_rules(spark, sample_dir):
    classified_df = jobs.filter_urls(spark, sample_dir)
    rule_matches_df = classified_df.select("page_id", "host", "path", "rule")
    assert_matches_sql(rule_matches_df, jobs_sql.MATCHING_URL_RULES, sample_dir)
    rule_verdicts = set(
        collect_tuples(classified_df.filter("rule is not null"), "rule", "verdict")
    )
    assert rule_verdicts == {
        (rule.host + rule.path, rule.verdict) for rule in jobs.URL_RULES
    }
