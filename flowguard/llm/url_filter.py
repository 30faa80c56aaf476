"""Allow or block pages by URL, using only DataFrame operations."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.literals import map_literal
from flowguard.llm.reputation import (
    compute_host_posteriors,
    posterior_lower_bound,
    posterior_mean,
)
from flowguard.llm.urls import COMPOUND_SUFFIXES, domain_and_suffix, url_host, url_path
from flowguard.operators.salting import salted_join
from flowguard.sources.storage import materialize

ALLOW = "allow"
BLOCK = "block"


def create_rules_df(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A table of rules from a mapping such as `{"example.org/es/": "block"}`."""
    return spark.range(1).select(
        F.explode(map_literal(verdicts, "string")).alias("rule", "verdict")
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame | None = None,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    url_column: str = "url",
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_share` and `bad_share_bound` to every page.

    `rules` has `rule` and `verdict` columns. A rule is a host plus a path prefix, and matches that
    host and its subdomains. The longest matching rule takes precedence, with ties resolved in
    favour of `block`. Rules with a verdict other than `allow` or `block` are ignored.

    If no rule matches, host reputation is used. `outcomes` has one row per labelled page, with
    `url` and `bad` columns; null labels are ignored. A host is blocked if its share of bad pages
    exceeds `max_bad_share` at the given confidence level. A host with no labelled pages falls back
    to the reputation of its domain, then of its suffix.

    A null URL, or one without `://`, has an empty host and path. Neither pages nor outcomes are
    deduplicated. Existing columns with the output names are overwritten. If `outcomes` is empty,
    only rules can block a page; if `pages` is empty, so is the result.
    """
    page_df = pages.select(
        F.struct("*").alias("page"), url_host(url_column).alias("host")
    )
    hosts = compute_host_posteriors(
        _count_pages_by_host(page_df, outcomes, compound_suffixes)
    ).select(
        "host",
        posterior_mean().alias("mean"),
        posterior_lower_bound(confidence).alias("bound"),
    )
    rules = create_rules_df(pages.sparkSession, {}) if rules is None else rules
    hosts = _with_matching_rules(materialize(hosts), rules)

    matching_rules = F.filter(
        "rules", lambda rule: F.col("path").startswith(rule["start"])
    )
    reputation_verdict = F.when(F.col("bound") > max_bad_share, BLOCK).otherwise(ALLOW)
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("best.rule"),
        "verdict": F.coalesce("best.verdict", reputation_verdict),
        "bad_share": F.col("mean"),
        "bad_share_bound": F.col("bound"),
    }
    page = F.col("page")
    for name, value in output_columns.items():
        page = page.withField(name, value)
    page_df = page_df.withColumn("path", url_path(F.col("page")[url_column]))
    return (
        salted_join(page_df, hosts, ["host"], scatter_by=["path"])
        .withColumn("best", F.array_max(matching_rules))
        .select(page.alias("page"))
        .select("page.*")
    )


def _count_pages_by_host(
    pages: DataFrame, outcomes: DataFrame, suffixes: Collection[str]
) -> DataFrame:
    """Count the labelled and bad pages of every host in either DataFrame."""
    labelled_df = outcomes.select(
        url_host("url").alias("host"), F.col("bad").cast("boolean")
    )
    domain, suffix = domain_and_suffix("host", suffixes)
    return materialize(
        labelled_df.unionByName(pages.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
        .withColumns({"domain": domain, "suffix": suffix})
    )


def _with_matching_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a `rules` column of each host's matching rules, as structs that compare by precedence.

    Rules are matched once per host rather than once per page. To allow an equi-join, each host is
    exploded into its suffixes: the last label, the last two labels, and so on.
    """
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        url_host(F.concat(F.lit("://"), "rule")).alias("scope"),
        F.struct(
            F.length("rule").alias("length"),
            "verdict",
            "rule",
            F.regexp_extract("rule", "(?s)/.*", 0).alias("start"),
        ).alias("rule"),
    )
    max_labels = rules.agg(F.max(_label_count("scope"))).first()[0] or 1
    scopes = F.transform(
        F.sequence(F.lit(1), F.least(_label_count("host"), F.lit(max_labels))),
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    matched = salted_join(
        hosts.select("host", F.explode(scopes).alias("scope")), rules, ["scope"]
    )
    rules_by_host = matched.groupBy("host").agg(F.collect_set("rule").alias("rules"))
    return hosts.join(rules_by_host, "host", "left")


def _label_count(host_column: str) -> Column:
    return F.regexp_count(host_column, F.lit(r"\.")) + 1
