"""Classify URLs by per-host path templates, using only built-in Spark functions.

Each host's paths form a tree, which is built one split at a time. Numbers and IDs in a segment are
replaced with placeholders. Sibling branches merge into `*` if they are rare, or if their labels do
not differ significantly from their siblings'; their subtrees then merge as well. A template's
purity is the fraction of its labelled pages that are bad, smoothed towards the rate for the rest of
its parent. A few labels therefore classify every page of a template, but no other part of the site.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    least,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from lendlake.llm.frames import store
from lendlake.llm.urls import extract_host, extract_path
from lendlake.operators.lookups import lookup_join
from lendlake.operators.rows import union_by_name

_COUNT_COLUMNS = ("pages", "labelled", "bad")
# Long runs of hexadecimal digits and dashes, with a decimal digit among the first sixteen.
_ID_PATTERN = r"(?i)\b(?=[a-f-]{0,15}\d)[0-9a-f][0-9a-f-]{15,}"


@dataclass(frozen=True)
class UrlRule:
    """An `allow` or `block` rule for a host and its subdomains, limited to the `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule can allow or block, not {self.verdict}")

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates.

    A branch keeps its name if it has no siblings, or if it has at least `least_pages` pages and its
    bad-label rate is at least `z_score` standard errors from theirs. `smoothing` is the weight of
    the parent's purity, as a pseudo-count of labels. A template is blocked at or above `purity`.
    """

    least_pages: int = 3
    z_score: float = 1.96
    smoothing: float = 1.0
    purity: float = 0.75


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    `is_bad` is the nullable label for each row of `pages`. The longest rule matching the `url` sets
    the verdict (ties go to the first rule) and supplies the label for unlabelled pages. If no rule
    matches, the template's purity sets the verdict. Hosts with no labels are allowed. A null URL,
    or one without `://`, has an empty host and path. Duplicate rows are counted separately.
    """
    urls = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        is_bad.alias("label"),
    ).withColumns(
        {"rule": _match_longest_rule(rules), "shape": _normalize_path(col("path"))}
    )
    label = coalesce("label", col("rule.verdict") == "block")
    shape_counts = urls.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count(label).alias("labelled"),
        count_if(label).alias("bad"),
    )
    template_verdict = when(col("purity") >= settings.purity, "block").otherwise(
        "allow"
    )
    return urls.join(
        build_path_templates(shape_counts, settings), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def label_by_terms(url: Column, terms: Sequence[str]) -> Column:
    """Return a weak label: true if the URL contains any term as a whole word, otherwise null."""
    terms_pattern = "|".join(map(re.escape, terms))
    return when(url.rlike(f"(?i)(?<![a-z])(?:{terms_pattern})(?![a-z])"), True)


def build_path_templates(shape_counts: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute the `template` and `purity` for each `host` and path `shape` from its label counts.

    Every step aggregates or joins by tree node, so no host has to fit into a single task.
    """
    shape_counts = store(shape_counts, "path-shapes")
    totals = shape_counts.agg(*_sum_counts()).first()
    # Cap the prior so that a host is never blocked solely because of other hosts' labels.
    prior = min(((totals.bad or 0) + 0.5) / ((totals.labelled or 0) + 1), 0.5)
    roots = shape_counts.groupBy("host").agg(*_sum_counts(), lit(prior).alias("prior"))
    roots = roots.select("host", lit("").alias("template"), "prior", _purity(settings))

    paths = lookup_join(shape_counts, roots, ["host"]).withColumn("level", lit(0))
    completed = []
    is_complete = size("shape") == col("level")
    while True:
        paths = store(_extend_to_next_split(paths, settings), "path-fork")
        completed.append(
            paths.filter(is_complete).select("host", "shape", "template", "purity")
        )
        remaining = paths.filter(~is_complete)
        if remaining.isEmpty():
            return union_by_name(completed)
        paths = store(_extend_one_segment(remaining, settings), "path-level")


def _extend_to_next_split(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template to the end of its path or the first level with a significant branch.

    Up to that level every node has one child, which inherits its prior. Those levels can therefore
    be aggregated in one pass, so the number of Spark jobs does not grow with path length.
    """
    node_key = ["host", "template"]
    suffix = posexplode(F.slice("shape", col("level") + 1, size("shape")))
    segments = paths.select(*node_key, *_COUNT_COLUMNS, suffix.alias("step", "segment"))
    branches = segments.groupBy(*node_key, "step", "segment").agg(*_sum_counts())
    parent_totals = branches.groupBy(*node_key, "step").agg(
        struct(*_sum_counts()).alias("family")
    )
    name = when(count("*") == 1, F.max("segment")).otherwise("*")
    chains = (
        lookup_join(branches, parent_totals, [*node_key, "step"])
        .groupBy(*node_key, "step", "family")
        .agg(
            name.alias("name"), bool_or(_is_significant_branch(settings)).alias("forks")
        )
        .groupBy(*node_key)
        .agg(
            sort_array(collect_list(struct("step", "name", "family"))).alias("chain"),
            F.min(when(col("forks"), col("step"))).alias("fork"),
        )
    )
    num_steps = least(size("shape") - col("level"), "fork")
    counts = get("chain", num_steps - 1).family
    updates = {
        "template": concat_ws("/", "template", F.slice("chain", 1, num_steps)["name"]),
        "purity": coalesce(
            _smoothed_bad_rate(counts.bad, counts.labelled, settings), "purity"
        ),
        "level": col("level") + num_steps,
    }
    return (
        lookup_join(paths, chains, node_key).withColumns(updates).drop("chain", "fork")
    )


def _extend_one_segment(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each path's template by one segment and assign it the new node's purity."""
    node_key = ["host", "template"]
    paths = paths.withColumn("segment", get("shape", col("level")))
    branches = paths.groupBy(*node_key, "segment").agg(
        *_sum_counts(), F.max("prior").alias("prior")
    )
    parent_totals = branches.groupBy(*node_key).agg(
        struct(*_sum_counts()).alias("family")
    )

    is_only_child = col("pages") == col("family.pages")
    name = when(
        is_only_child | _is_significant_branch(settings), col("segment")
    ).otherwise("*")
    named_branches = lookup_join(branches, parent_totals, node_key).withColumn(
        "name", name
    )
    sibling_counts = expr("family.bad - bad"), expr("family.labelled - labelled")
    children = (
        named_branches.groupBy(*node_key, "name", "family", "prior")
        .agg(*_sum_counts())
        .withColumn("prior", _smoothed_bad_rate(*sibling_counts, settings))
        .select(*node_key, "name", "prior", _purity(settings))
    )
    edges = lookup_join(
        named_branches.select(*node_key, "segment", "name"),
        children,
        [*node_key, "name"],
    )
    return (
        paths.drop("prior", "purity")
        .join(edges, [*node_key, "segment"])
        .withColumn("template", concat_ws("/", "template", "name"))
        .withColumn("level", col("level") + 1)
        .drop("segment", "name")
    )


def _is_significant_branch(settings: TreeSettings) -> Column:
    return (col("pages") >= settings.least_pages) & (_z_score() >= settings.z_score)


def _z_score() -> Column:
    """Return a branch's absolute two-proportion z-score against its siblings; null if undefined."""
    sibling_labelled = col("family.labelled") - col("labelled")
    rate_diff = try_divide("bad", "labelled") - try_divide(
        expr("family.bad - bad"), sibling_labelled
    )
    pooled_rate = try_divide("family.bad", "family.labelled")
    size_factor = try_divide(lit(1), "labelled") + try_divide(lit(1), sibling_labelled)
    return try_divide(
        F.abs(rate_diff), sqrt(pooled_rate * (1 - pooled_rate) * size_factor)
    )


def _purity(settings: TreeSettings) -> Column:
    return _smoothed_bad_rate(col("bad"), col("labelled"), settings).alias("purity")


def _smoothed_bad_rate(
    bad_count: Column, labelled_count: Column, settings: TreeSettings
) -> Column:
    return (bad_count + settings.smoothing * col("prior")) / (
        labelled_count + settings.smoothing
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _normalize_path(path: Column) -> Column:
    """Split a path into segments, replacing IDs and numbers with placeholders."""
    normalized = regexp_replace(
        regexp_replace(path, _ID_PATTERN, "{id}"), r"\d+", "{n}"
    )
    return array_remove(split(normalized, "/"), "")


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching `host` and `path`, or null."""
    candidates = [
        when(
            rule.fits(col("host"), col("path")),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )
