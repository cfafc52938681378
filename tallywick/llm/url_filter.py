"""Classify URLs with explicit rules and learned path templates, using only DataFrame functions.

Each host's paths form a trie of segments, which is generalised from the root down. Templates use
wildcards made of characters that cannot appear in a path:

    #     a number or long hexadecimal id within a segment
    ?     any segment too rare at this position to be kept as a literal
    ??    any of the sibling branches with statistically similar labels

Merged branches pool their labels at all deeper levels. For example, `/en/print/12` and
`/de/print/7` both count towards rejecting `/??/print/#`, even if neither language has enough
labels on its own.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.text import ascii_lower
from tallywick.operators.joins import lookup
from tallywick.sources.scratch import materialize, temporary_folder

_NUMBER, _ANY_RARE, _ANY_ALIKE = "#", "?", "??"
_ID_OR_NUMBER = r"[0-9a-fA-F]{8}[0-9a-fA-F-]{8,}|[0-9]+"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TemplateSettings:
    """Parameters for learning and rejecting path templates.

    A segment seen on fewer than `min_pages` pages becomes a wildcard. A branch is similar to its
    siblings if its bad-label rate is within `max_z_score` standard errors of theirs. A template's
    purity is its bad-label rate, smoothed with `prior_labels` pseudo-counts at the global rate.
    Templates with a purity of at least `reject_purity` are rejected. Trie depth is not capped.
    """

    min_pages: int = 5
    max_z_score: float = 2.0
    prior_labels: float = 2.0
    reject_purity: float = 0.75


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first `://` and the path, query or fragment."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Assign an allow or block verdict to each row of `pages`, which needs `page_id` and `url`.

    `is_bad` is the page's label, or null if unlabelled. The longest matching rule takes precedence,
    with ties broken by list order. If no rule matches, a page is blocked when its template is
    rejected. Templates without labels are never rejected.

    Returns one row per input row, including duplicates and rows with a null id, with `page_id`,
    `host`, `path`, `rule`, `verdict`, `template` and `purity`. A URL that is null or lacks `://`
    has an empty host and path. Other columns of `pages` are ignored.
    """
    url = F.col("url")
    parsed_df = materialize(
        pages.select(
            "page_id",
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            is_bad.alias("is_bad"),
        ).withColumn("shape", F.regexp_replace("path", _ID_OR_NUMBER, _NUMBER))
    )
    rule = _match_longest_rule(rules)
    template_verdict = F.when(F.col("is_rejected"), "block").otherwise("allow")
    return lookup(
        parsed_df, _learn_templates(parsed_df, settings), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _learn_templates(parsed_df: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return `template`, `purity` and `is_rejected` for each `host` and path `shape`."""
    with temporary_folder(parsed_df.sparkSession, "templates") as temp_dir:
        segments = F.split(F.substr("shape", F.lit(2)), "/")
        shapes_df = materialize(
            parsed_df.groupBy("host", "shape")
            .agg(
                F.count("*").alias("pages"),
                F.count("is_bad").alias("labelled"),
                F.count_if("is_bad").alias("bad"),
            )
            .withColumns({"segments": segments, "template": F.lit("")}),
            temp_dir,
        )
        (prior,) = shapes_df.agg(F.try_divide(F.sum("bad"), F.sum("labelled"))).first()
        shapes_df = _complete_templates(shapes_df, settings, temp_dir)
        smoothing = settings.prior_labels
        purity = F.try_divide(
            F.col("bad") + smoothing * (prior or 0.0), F.col("labelled") + smoothing
        )
        is_rejected = (F.col("labelled") > 0) & (purity >= settings.reject_purity)
        templates_df = _sum_counts(shapes_df, "host", "template").select(
            "host", "template", purity.alias("purity"), is_rejected.alias("is_rejected")
        )
        shape_templates_df = shapes_df.select("host", "shape", "template")
        return materialize(
            lookup(shape_templates_df, templates_df, ["host", "template"])
        )


def _complete_templates(
    shapes_df: DataFrame, settings: TemplateSettings, temp_dir: str
) -> DataFrame:
    """Build each `template` by consuming its `segments`. Each pass skips completed shapes."""
    is_complete = F.size("segments") == 0
    completed_path = f"{temp_dir}/complete"
    while True:
        shapes_df = _extend_templates(shapes_df, settings, temp_dir)
        shapes_df.where(is_complete).write.mode("append").parquet(completed_path)
        shapes_df = shapes_df.where(~is_complete)
        if shapes_df.isEmpty():
            return shapes_df.sparkSession.read.schema(shapes_df.schema).parquet(
                completed_path
            )
        shapes_df = _skip_single_branch_levels(shapes_df, settings, temp_dir)


def _skip_single_branch_levels(
    shapes_df: DataFrame, settings: TemplateSettings, temp_dir: str
) -> DataFrame:
    """Advance each template through all consecutive single-branch levels in one pass.

    If a template has too few pages, all remaining segments are rare. Otherwise, the segments in
    the longest common prefix of its shapes are kept as literals.
    """
    parent_keys = ["host", "template"]
    n_remaining = F.size("segments")
    segment_matches = F.zip_with(
        F.min("segments"), F.max("segments"), lambda a, b: a.eqNullSafe(b)
    )
    prefixes_df = shapes_df.groupBy(*parent_keys).agg(
        (F.sum("pages") < settings.min_pages).alias("is_rare"),
        (F.array_position(F.array_append(segment_matches, False), False) - 1)
        .cast("int")
        .alias("shared"),
    )
    skipped_segments = F.when(
        F.col("is_rare"), F.array_repeat(F.lit(_ANY_RARE), n_remaining)
    ).otherwise(F.slice("segments", 1, F.col("shared")))
    updated_columns = {
        "template": F.concat_ws("/", "template", skipped_segments),
        "segments": F.slice("segments", F.size(skipped_segments) + 1, n_remaining),
    }
    joined_df = lookup(shapes_df, materialize(prefixes_df, temp_dir), parent_keys)
    return materialize(
        joined_df.withColumns(updated_columns).drop("is_rare", "shared"), temp_dir
    )


def _extend_templates(
    shapes_df: DataFrame, settings: TemplateSettings, temp_dir: str
) -> DataFrame:
    """Extend each template with its next segment or the corresponding wildcard."""
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    segment = F.col("segment")
    next_segment_df = shapes_df.withColumns(
        {
            "segment": F.get("segments", 0),
            "segments": F.slice("segments", 2, F.size("segments")),
        }
    )
    literals_df = (
        _sum_counts(next_segment_df.where(segment.isNotNull()), *branch_keys)
        .where(F.col("pages") >= settings.min_pages)
        .select(*branch_keys, F.lit(True).alias("is_fixed"))
    )
    is_variable = segment.isNotNull() & F.col("is_fixed").isNull()
    generalised_df = materialize(
        lookup(next_segment_df, literals_df, branch_keys)
        .withColumn("segment", F.when(is_variable, _ANY_RARE).otherwise(segment))
        .drop("is_fixed"),
        temp_dir,
    )
    branch_counts_df = materialize(
        _sum_counts(generalised_df.where(segment.isNotNull()), *branch_keys), temp_dir
    )
    parent_counts_df = _sum_counts(branch_counts_df, *parent_keys).select(
        *parent_keys, F.struct(*_COUNT_COLUMNS).alias("family")
    )
    similar_branches_df = (
        lookup(branch_counts_df, parent_counts_df, parent_keys)
        .where(_is_like_siblings(settings.max_z_score))
        .select(*branch_keys, F.lit(_ANY_ALIKE).alias("merged"))
    )
    extended_template = F.concat_ws("/", "template", F.coalesce("merged", segment))
    return materialize(
        lookup(generalised_df, materialize(similar_branches_df, temp_dir), branch_keys)
        .withColumn("template", extended_template)
        .drop("segment", "merged"),
        temp_dir,
    )


def _sum_counts(df: DataFrame, *group_keys: str) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _is_like_siblings(max_z_score: float) -> Column:
    """Compare a branch to its siblings by two-proportion z-test; null unless both have labels."""
    n_labelled = F.col("labelled")
    n_bad = F.col("bad")
    parent_counts = F.col("family")
    n_sibling_labelled = parent_counts["labelled"] - n_labelled
    pooled_rate = F.try_divide(parent_counts["bad"], parent_counts["labelled"])
    rate_diff = F.try_divide(n_bad, n_labelled) - F.try_divide(
        parent_counts["bad"] - n_bad, n_sibling_labelled
    )
    variance = F.try_divide(
        pooled_rate * (1 - pooled_rate) * parent_counts["labelled"],
        n_labelled.cast("double") * n_sibling_labelled,
    )
    return rate_diff * rate_diff <= max_z_score**2 * variance
