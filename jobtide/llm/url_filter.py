"""Classify pages with URL allow and block rules, propagating blocks to URL aliases.

Two URLs are *aliases* if they have the same canonical form or are connected by redirects and
canonical links, in either direction and possibly through uncrawled URLs. A URL that matches a rule
gets that rule's verdict, so an explicit allow overrides a block on any alias. An unmatched URL is
blocked if any of its aliases is blocked, and allowed otherwise. Allow rules do not propagate: a
blocked site could otherwise unblock its mirrors by pointing at an allowed page.

Edge cases: a null URL, or one without ``://``, has an empty host and path, no rule and no alias,
and is allowed. Null HTML yields no links, and long HTML is not truncated. Every input row produces
one output row, including duplicates and rows with a null id. Empty input produces an empty result.

All steps use the DataFrame API. The HTML is read once and never shuffled, the host is never a
shuffle key as long as the rule table is small, and large alias groups are salted to handle skew.
"""

import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import urls
from jobtide.operators.components import find_component_roots
from jobtide.operators.joins import join_lookup
from jobtide.operators.skew import join_salted, with_group_totals
from jobtide.session import materialize
from jobtide.sources.literals import literal_rows

ALLOW, BLOCK = "allow", "block"

RULE_SCHEMA = {"action": "string", "host": "string", "path": "string"}


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from (action, host, path) tuples."""
    return literal_rows(spark, RULE_SCHEMA, rules)


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns the page id, ``host``, ``path``, ``rule``, ``verdict``, ``blocked_by`` and
    ``alias_group``.

    A rule (``action``, ``host``, ``path``) matches its host and all subdomains by path prefix. The
    longest match takes precedence, with ties going to allow. Rules with no host or with an action
    other than allow or block are ignored; a null path matches every path.

    ``redirects`` has two URL columns, such as the HTTP redirects logged by a crawler.
    ``blocked_by`` is the page's own block rule or, if no rule matches the page, the
    lexicographically first block rule among its aliases.
    """
    crawled_df = materialize(
        pages.select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col(id_column).alias("id"),
            F.col(url_column).alias("url"),
            urls.extract_declared_targets(F.col(html_column)).alias("references"),
        )
    )
    links_df = materialize(_build_alias_edges(crawled_df, redirects))
    linked_urls_df = links_df.select(
        F.explode(F.array("url", "target")).alias("url")
    ).distinct()
    urls_df = crawled_df.drop("references").unionByName(
        linked_urls_df, allowMissingColumns=True
    )
    url_rules_df = materialize(_with_matching_rule(urls_df, rules))
    edges_df = links_df.select(
        *(urls.canonicalize_url(F.col(name)).alias(name) for name in links_df.columns)
    )
    roots_df = find_component_roots(edges_df).toDF("form", "root")
    grouped_df = join_salted(url_rules_df, roots_df, ["form"], "spread", "left")
    grouped_df = grouped_df.withColumn("group", F.coalesce("root", "form", F.lit("")))
    direct_block_rule = F.when(F.col("action") == BLOCK, F.col("rule"))
    group_block_rule = F.min(F.when(F.isnotnull("form"), direct_block_rule))
    propagated_df = with_group_totals(
        grouped_df, ["group"], "spread", shared_block=group_block_rule
    )
    blocked_by = F.when(F.isnull("rule"), F.col("shared_block")).otherwise(
        direct_block_rule
    )
    return propagated_df.filter(F.isnotnull("row_no")).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        F.when(F.isnull(blocked_by), ALLOW).otherwise(BLOCK).alias("verdict"),
        blocked_by.alias("blocked_by"),
        F.nullif("group", F.lit("")).alias("alias_group"),
    )


def _build_alias_edges(crawled_df: DataFrame, redirects: DataFrame | None) -> DataFrame:
    references_df = crawled_df.select("url", F.explode("references").alias("reference"))
    links_df = references_df.select(
        "url", urls.resolve_url(F.col("reference"), F.col("url")).alias("target")
    )
    if redirects is not None:
        links_df = links_df.union(redirects)
    # Drop self-loops, since most canonical links point to the page itself.
    return links_df.filter("url != target")


def _with_matching_rule(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse each URL and add the highest-precedence matching ``rule`` and its ``action``."""
    domain = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    rules = rules.filter(F.col("action").isin(ALLOW, BLOCK) & (domain != "")).select(
        "action", domain.alias("domain"), F.ifnull("path", F.lit("")).alias("prefix")
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host_suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    url = F.col("url")
    parsed_df = urls_df.withColumns({"host": urls.host(url), "path": urls.path(url)})
    candidates_df = parsed_df.withColumn(
        "domain", F.explode(F.array_distinct(host_suffixes))
    )
    rule = F.concat("domain", "prefix")
    # Ties go to "allow" because it sorts before "block".
    precedence = F.struct(-F.length(rule), "action", rule.alias("rule"))
    return (
        join_lookup(candidates_df, rules, ["domain"], "left")
        .groupBy(*parsed_df.columns)
        .agg(F.min(F.when(F.startswith("path", "prefix"), precedence)).alias("winner"))
        .select(
            "row_no",
            "id",
            "host",
            "path",
            "winner.rule",
            "winner.action",
            urls.canonicalize_url(url).alias("form"),
            F.xxhash64("row_no", "url").alias("spread"),
        )
    )
