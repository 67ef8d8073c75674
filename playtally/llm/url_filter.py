"""Redirect-aware URL allowlist and blocklist filtering, using only DataFrame operations.

Redirects and canonical links mark two URLs as aliases of the same page. Aliases are grouped into
connected components, and a block on one URL propagates to its whole component. An explicitly
allowed URL stays allowed. Allow rules do not propagate, so a page cannot unblock its aliases by
declaring an allowed site as canonical.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    size,
    split,
    struct,
    substr,
    substring_index,
)

from playtally.llm import urls
from playtally.llm.components import connected_components
from playtally.operators.skew import lookup_join
from playtally.sources.scratch import materialize


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a small rule table from (action, host/path) pairs like ``("block", "a.org/ads/")``."""
    literals = array(*[struct(lit(action), lit(rule)) for action, rule in rules])
    typed_rules = literals.cast("array<struct<action: string, rule: string>>")
    return spark.range(0, 1, numPartitions=1).select(inline(typed_rules))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate each page's URL against ``rules`` (``action``, ``rule``), a table of any size.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest matching rule takes precedence, and ties resolve to allow. An unmatched URL is blocked
    if a rule blocks any of its aliases, crawled or not, and is allowed otherwise. Aliases come from
    canonical links, meta refresh tags and the crawler's ``redirects`` log (``url``, ``location``).

    Returns one row per input row with ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``url`` and ``blocked_alias``, the lexicographically smallest blocked alias when the block is
    inherited. A null URL, or one without ``://``, has an empty host and path and no aliases. Null
    HTML declares no aliases. Rules with a null field, an empty host or an action other than
    ``allow`` or ``block`` are ignored.
    """
    rules = _parse_rules(rules)
    tags = urls.extract_head_tags(col("html")).alias("tags")
    row_id = monotonically_increasing_id()
    page_tags = materialize(pages.select("page_id", "url", tags, row_id.alias("row")))
    alias_edges = _build_alias_edges(page_tags, redirects)
    with_rules = _with_matching_rule(page_tags.drop("tags"), rules)
    with_blocked_aliases = lookup_join(
        materialize(with_rules.withColumn("address", urls.normalize_url(col("url")))),
        _propagate_blocks_to_aliases(alias_edges, rules),
        "address",
    )
    return with_blocked_aliases.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(action, IF(blocked_alias IS NULL, 'allow', 'block')) AS verdict",
        "url",
        "IF(action IS NULL, blocked_alias, NULL) AS blocked_alias",
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Return the highest-precedence rule for each ``scope`` (domain and path prefix)."""
    rule_url = concat(lit("://"), "rule")
    precedence = struct(length("rule"), col("action") == "allow", "rule", "action")
    return materialize(
        rules.filter("action IN ('allow', 'block')")
        .groupBy(
            urls.extract_host(rule_url).alias("domain"),
            urls.extract_path(rule_url).alias("prefix"),
        )
        .agg(F.max(precedence).alias("decision"))
        .filter("domain != ''")
        .selectExpr(
            "domain",
            "length(prefix) AS length",
            "domain || prefix AS scope",
            "decision",
        )
    )


def _with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the best-matching ``rule`` and ``action`` for each ``url``.

    Input rows must be distinct. Each domain suffix of a URL is looked up once per distinct prefix
    length among that domain's rules, regardless of how many rules the domain has.
    """
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = [
        substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    ]
    url_parts = {
        "host": urls.extract_host(col("url")),
        "path": urls.extract_path(col("url")),
    }
    exploded_domain = explode_outer(array_distinct(array(*domains)))
    candidates = lookup_join(
        df.withColumns(url_parts).withColumn("domain", exploded_domain),
        rules.select("domain", "length").distinct(),
        "domain",
    ).selectExpr(*df.columns, *url_parts, "domain || left(path, length) AS scope")
    return (
        lookup_join(candidates, rules.select("scope", "decision"), "scope")
        .groupBy(*df.columns, *url_parts)
        .agg(F.max("decision").alias("best"))
        .select(*df.columns, *url_parts, "best.rule", "best.action")
    )


def _build_alias_edges(page_tags: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Build an edge list of normalized URLs that refer to the same page."""
    url, tags = col("url"), col("tags")
    hrefs = page_tags.select(
        url,
        urls.extract_base_href(tags).alias("base"),
        explode(urls.extract_alias_hrefs(tags)).alias("location"),
    )
    if redirects is not None:
        hrefs = hrefs.unionByName(redirects.selectExpr("url", "'' AS base", "location"))
    resolved = hrefs.withColumn("base", urls.resolve_href(url, col("base"))).withColumn(
        "target", urls.resolve_href(col("base"), col("location"))
    )
    edge_cols = [
        urls.normalize_url(col(name)).alias(name) for name in ("url", "target")
    ]
    return materialize(resolved.select(*edge_cols))


def _propagate_blocks_to_aliases(alias_edges: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``address`` whose connected component contains a blocked URL.

    ``blocked_alias`` is the lexicographically smallest blocked URL in that component.
    """
    leaves = connected_components(alias_edges).toDF("url", "root")
    members = leaves.union(leaves.select("root", "root").distinct())
    blocked_components = (
        _with_matching_rule(members, rules)
        .filter("action = 'block'")
        .groupBy("root")
        .agg(substr(F.min("url"), lit(len("://") + 1)).alias("blocked_alias"))
    )
    blocked_members = lookup_join(
        members, materialize(blocked_components), "root", "inner"
    )
    return materialize(blocked_members.selectExpr("url AS address", "blocked_alias"))
