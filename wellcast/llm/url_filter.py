"""URL classification using explicit rules, with a learned path template tree as the fallback."""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.llm.path_templates import TemplateTree, TreeSettings

MIN_PURITY = 0.6


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def learn_url_templates(
    pages: DataFrame,
    is_bad: Column,
    url_column: str = "url",
    settings: TreeSettings = TreeSettings(),
) -> TemplateTree:
    """Learn a template tree per host from all pages. ``is_bad`` is null for unlabeled pages."""
    parsed_df = pages.select(url_host(url_column), url_path(url_column), is_bad)
    return TemplateTree.learn(parsed_df.toDF("host", "path", "is_bad"), settings)


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Iterable[UrlRule] = (),
    min_purity: float = MIN_PURITY,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to every row.

    The longest matching rule applies, with ``block`` taking precedence on ties. If no rule matches,
    a URL is blocked when its template's smoothed bad-page rate is at least ``min_purity``. URLs
    whose host is not in the tree have no template and are allowed by default. A null URL, or one
    without ``://``, has an empty host and path. Duplicate rows get the same verdict, and input
    columns with these names are overwritten. Skewed hosts are salted on the entire row, so even
    pages with the same URL are spread across partitions.
    """
    parsed_df = pages.select(F.struct("*"), url_host(url_column), url_path(url_column))
    matched_rule = _match_longest_rule(rules)
    template_verdict = F.when(F.col("purity") >= min_purity, "block").otherwise("allow")
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": matched_rule["rule"],
        "verdict": F.coalesce(matched_rule["verdict"], template_verdict),
        "template": F.col("template"),
        "purity": F.col("purity"),
    }
    salt_key = F.col("page").cast("string")
    return tree.match(
        parsed_df.toDF("page", "host", "path"), spread_by=salt_key
    ).select(
        *[F.col("page")[name].alias(name) for name in pages.drop(*new_columns).columns],
        *[value.alias(name) for name, value in new_columns.items()],
    )


def _match_longest_rule(rules: Iterable[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    cases = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block")
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        result = F.struct(name.alias("rule"), verdict.alias("verdict"))
        cases = cases.when(host_matches & path.startswith(rule.path), result)
    return cases
