"""Per-host URL path template trees, built level by level for all hosts in parallel.

Numbers and hexadecimal ids in a segment are normalized to ``{n}`` and ``{id}``. Under each node,
segments that are rare, or whose labels do not differ significantly from their siblings', merge into
the wildcard ``*``. The rest merge with siblings of a similar bad-page rate, as ``(ads|3 more)``.
Merged branches combine their subtrees. Every step is an aggregation or a salted lookup join, so no
task holds all of a host's data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.operators.skew import lookup_join
from wellcast.workspace import materialize

NODE_KEY = ["host", "node"]
SEGMENT_KEY = [*NODE_KEY, "segment"]
_COUNT_COLUMNS = ["pages", "labelled", "bad"]
_HEX_ID = r"(?<![0-9A-Za-z])[0-9A-Fa-f][0-9A-Fa-f-]{15,127}(?![0-9A-Za-z])"


@dataclass(frozen=True)
class TreeSettings:
    """Branching thresholds and smoothing parameters for a template tree.

    A segment with fewer than ``min_pages`` pages maps to the wildcard, regardless of node size. A
    segment is split from its siblings if its chi-squared statistic exceeds ``significance`` (10.83
    is p = 0.001), and is grouped with those in the same bad-page rate bin, out of ``bands`` bins.
    Purity is smoothed with ``smoothing`` pseudo-counts at the rate of the surrounding branches. A
    tree has at most ``depth`` levels; the last treats the remaining path as a single segment.
    """

    min_pages: int = 5
    significance: float = 10.83
    bands: int = 4
    smoothing: float = 5.0
    depth: int = 6


@dataclass(frozen=True)
class TemplateTree:
    """Template trees stored as a node table per level and ``branches`` tables between levels.

    A node row has its ``host``, template (``node``), total, labelled and bad page counts
    (``pages``, ``labelled``, ``bad``) and smoothed ``purity``. Each non-wildcard segment has a row
    of ``host``, ``node``, ``segment`` and ``branch`` name, so a node can have any number of
    segments. Paths are split into at most ``depth`` segments.
    """

    levels: list[DataFrame]
    branches: list[DataFrame]
    depth: int

    @classmethod
    def learn(
        cls, pages: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "TemplateTree":
        """Fit the trees from ``host``, ``path`` and a nullable ``is_bad`` label."""
        paths = materialize(
            pages.groupBy("host", _path_segments(settings.depth).alias("segments")).agg(
                F.count("*").alias("pages"),
                F.count("is_bad").alias("labelled"),
                F.count_if("is_bad").alias("bad"),
            )
        )
        depth, overall_rate = paths.agg(
            F.max(F.size("segments")), F.try_divide(F.sum("bad"), F.sum("labelled"))
        ).first()
        root_prior = F.struct(
            F.lit(overall_rate or 0.0).alias("rate"),
            *[F.lit(None).cast("long").alias(name) for name in ("labelled", "bad")],
        )
        paths = paths.withColumns({"node": F.lit(""), "parent": root_prior})
        levels = [materialize(_compute_node_stats(paths, settings.smoothing))]
        branches = []
        for level in range(depth or 0):
            paths = paths.filter(F.size("segments") > level).drop("parent")
            with_segment = paths.withColumn("segment", F.get("segments", level))
            branches.append(
                materialize(_find_branches(with_segment, levels[-1], settings))
            )
            parent = F.struct("rate", "labelled", "bad").alias("parent")
            paths = lookup_join(
                paths, levels[-1].select(*NODE_KEY, parent), NODE_KEY, "segments"
            )
            paths = materialize(_descend(paths, branches[-1], level, "segments"))
            levels.append(materialize(_compute_node_stats(paths, settings.smoothing)))
        return cls(levels, branches, settings.depth)

    def match(self, pages: DataFrame, spread_by: Column | str) -> DataFrame:
        """Add the deepest matching ``template`` and its ``purity`` per ``host`` and ``path``."""
        pages = pages.withColumns(
            {
                "segments": _path_segments(self.depth),
                "node": F.lit(""),
                "template": F.lit(None).cast("string"),
                "purity": F.lit(None).cast("double"),
            }
        )
        for level, nodes in enumerate(self.levels):
            purity_lookup = nodes.select(
                *NODE_KEY, F.col("purity").alias("node_purity")
            )
            matched_template = F.when(
                F.col("node_purity").isNotNull(), F.concat(*NODE_KEY)
            )
            pages = (
                lookup_join(pages, purity_lookup, NODE_KEY, spread_by, "left")
                .withColumns(
                    {
                        "template": F.coalesce(matched_template, "template"),
                        "purity": F.coalesce("node_purity", "purity"),
                    }
                )
                .drop("node_purity")
            )
            if level < len(self.branches):
                pages = _descend(pages, self.branches[level], level, spread_by)
        return pages.drop("segments", "node")


def _path_segments(depth: int) -> Column:
    """Normalize ids and split the full path into at most ``depth`` non-empty segments."""
    normalized = F.regexp_replace(
        F.regexp_replace("path", _HEX_ID, "{id}"), "[0-9]+", "{n}"
    )
    return F.array_remove(F.split(F.btrim(normalized, F.lit("/")), "/+", depth), "")


def _descend(
    paths: DataFrame, branches: DataFrame, level: int, spread_by: Column | str
) -> DataFrame:
    """Advance each path to the child node for its next segment. Exhausted paths match no node."""
    with_segment = paths.withColumn("segment", F.get("segments", level))
    branch = F.when(F.col("segment").isNull(), "").otherwise(
        F.coalesce("branch", F.lit("*"))
    )
    return (
        lookup_join(with_segment, branches, SEGMENT_KEY, spread_by, "left")
        .withColumn("node", F.concat("node", F.lit("/"), branch))
        .drop("segment", "branch")
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _compute_node_stats(paths: DataFrame, smoothing: float) -> DataFrame:
    """Compute page counts and smoothed purity per node.

    The prior ``rate`` comes from the parent's other pages to avoid double counting.
    """

    def smooth_rate(bad: Column, labelled: Column, prior: Column) -> Column:
        return (bad + smoothing * prior) / (labelled + smoothing)

    parent = F.col("parent")
    bad = F.col("bad")
    labelled = F.col("labelled")
    prior_rate = smooth_rate(
        parent["bad"] - bad, parent["labelled"] - labelled, parent["rate"]
    )
    return (
        paths.groupBy(*NODE_KEY, "parent")
        .agg(*_sum_counts())
        .withColumn("rate", F.coalesce(prior_rate, parent["rate"]))
        .withColumn("purity", smooth_rate(bad, labelled, F.col("rate")))
        .drop("parent")
    )


def _find_branches(
    paths: DataFrame, nodes: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Return the ``branch`` name of each segment that differs significantly from its siblings."""
    frequent_segments = (
        paths.groupBy(*SEGMENT_KEY)
        .agg(*_sum_counts())
        .filter(F.col("pages") >= settings.min_pages)
    )
    node_totals = F.col("whole")
    bad = F.col("bad")
    labelled = F.col("labelled")
    rate = F.try_divide(node_totals["bad"], node_totals["labelled"])
    variance = (
        labelled
        * rate
        * (1 - rate)
        * (1 - F.try_divide(labelled, node_totals["labelled"]))
    )
    chi_squared = F.try_divide(F.pow(bad - labelled * rate, 2), variance)
    band = F.least(F.floor(settings.bands * bad / labelled), F.lit(settings.bands - 1))
    significant_segments = materialize(
        lookup_join(
            frequent_segments,
            nodes.select(*NODE_KEY, F.struct(*_COUNT_COLUMNS).alias("whole")),
            NODE_KEY,
            "segment",
        )
        .filter(chi_squared > settings.significance)
        .select(*SEGMENT_KEY, band.alias("band"))
    )

    band_key = [*NODE_KEY, "band"]
    num_segments = F.count("*")
    first_segment = F.min("segment")
    branch_name = F.when(
        num_segments > 1,
        F.format_string("(%s|%d more)", first_segment, num_segments - 1),
    ).otherwise(first_segment)
    branch_names = materialize(
        significant_segments.groupBy(band_key).agg(branch_name.alias("branch"))
    )
    return lookup_join(significant_segments, branch_names, band_key, "segment").select(
        *SEGMENT_KEY, "branch"
    )
