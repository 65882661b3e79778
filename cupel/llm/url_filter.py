"""Apply URL allow/block rules to pages and propagate blocks to aliases, using only built-in functions.

Redirects and canonical links indicate that two URLs refer to the same page. The connected components of those edges
group equivalent URLs, so a blocked page cannot bypass the filter under another URL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    when,
)

from cupel.llm.columns import let, null_to_empty
from cupel.llm.components import connected_components
from cupel.llm.joins import skew_join_aggregate
from cupel.llm.urls import (
    normalize_url,
    extract_host,
    host_suffixes,
    extract_path,
    resolve_url,
)
from cupel.session import materialize

ALLOW, BLOCK = "allow", "block"

_CANONICAL_TAG = r"""(?i)<link(?=[^<>]*\srel\s*+=\s*+["']?canonical\b)[^<>]*+>"""
_REFRESH_TAG = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*+=\s*+["']?refresh\b)[^<>]*+>"""
_LINK_TARGET = r"""(?i)\shref\s*+=\s*+["']?\s*+([^"'\s>]+)"""
_REFRESH_TARGET = r"""(?i)\burl\s*+=\s*+["']?([^"'\s>]+)"""
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Label each distinct (`page_id`, `url`) in `pages` as allowed or blocked.

    `rules` has the columns `host`, `path` and `action`; see `match_rules`. Aliases come from canonical links and
    redirects in each page's `html`. `redirects` can supply more as `url` and `target`, e.g. from a crawler. The
    result adds `host`, `path`, `rule`, `verdict` and `blocked_via`. For an inherited block, `blocked_via` is the
    lexicographically smallest explicitly blocked URL in the same component.

    A URL that matches a rule gets that rule's action. Any other URL is blocked if its component has an explicitly
    blocked URL and no explicitly allowed one. An allow takes precedence so that a spam page cannot get a site blocked
    by declaring it as canonical. A URL that is null or has no host has no rule or aliases, and is allowed.
    """
    page_aliases = materialize(
        pages.select(
            "page_id", "url", extract_url_aliases("url", "html").alias("targets")
        ),
        "pages",
    )
    edges = page_aliases.select("url", explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.unionByName(
            redirects.select(
                "url", resolve_url(col("url"), col("target")).alias("target")
            )
        )
    page_actions = materialize(
        match_rules(page_aliases.select("page_id", "url"), rules), "ruled_pages"
    )
    blocked_aliases = _find_blocked_aliases(page_actions, edges, rules)
    # Give each page that cannot inherit a block its own join key, to avoid skew on null keys.
    join_key = coalesce(
        when(col("rule").isNull(), normalize_url("url")),
        concat_ws(" ", lit("#"), "page_id"),
    )
    verdict = coalesce(
        "action", when(col("blocked_via").isNull(), ALLOW).otherwise(BLOCK)
    )
    return page_actions.join(blocked_aliases, join_key == col("node"), "left").select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        verdict.alias("verdict"),
        "blocked_via",
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the distinct rows of `urls` with the best `rule` (host plus path) for each `url` and its `action`.

    A rule matches its host and all subdomains by path prefix; a null path matches every path. The longest rule
    wins, with ties resolved in favour of allow. Rules with an unknown action or no host are ignored.
    """
    valid_rules = rules.filter(col("action").isin(ALLOW, BLOCK)).select(
        lower("host").alias("suffix"), null_to_empty("path").alias("prefix"), "action"
    )
    candidates = urls.select(
        "*", explode_outer(host_suffixes(extract_host("url"))).alias("candidate")
    )
    join_condition = (col("candidate") == col("suffix")) & extract_path(
        "url"
    ).startswith(col("prefix"))
    rule = concat("suffix", "prefix")
    rank = struct((-length(rule)).alias("shortness"), col("action"), rule.alias("rule"))
    best_match = F.min(when(rule.isNotNull(), rank)).alias("best")
    matches_by_url = candidates.join(valid_rules, join_condition, "left").groupBy(
        *urls.columns
    )
    return matches_by_url.agg(best_match).select(
        *urls.columns, "best.rule", "best.action"
    )


def extract_url_aliases(url_col: str, html_col: str) -> Column:
    """Extract a page's canonical link and meta refresh targets as absolute URLs, ignoring comments and scripts."""

    def extract_target(markup: Column, tag_pattern: str, target_pattern: str) -> Column:
        link = regexp_extract(regexp_extract(markup, tag_pattern, 0), target_pattern, 1)
        return let(
            replace(link, lit("&amp;"), lit("&")),
            lambda href: resolve_url(col(url_col), href),
        )

    return let(
        regexp_replace(null_to_empty(html_col), _COMMENT_OR_SCRIPT, ""),
        lambda markup: array_compact(
            array(
                extract_target(markup, _CANONICAL_TAG, _LINK_TARGET),
                extract_target(markup, _REFRESH_TAG, _REFRESH_TARGET),
            )
        ),
    )


def _find_blocked_aliases(
    page_actions: DataFrame, edges: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the normalized URLs (`node`) in components with a blocked URL (`blocked_via`) and no allowed URL."""
    components = connected_components(
        edges.select(
            normalize_url("url").alias("one"), normalize_url("target").alias("other")
        )
    )
    members = components.union(
        components.select(col("component").alias("node"), "component").distinct()
    )
    # Rules apply to both endpoints of an edge, even if they were never crawled.
    endpoint_actions = match_rules(
        edges.select(explode(array("url", "target")).alias("url")), rules
    )
    matched_urls = (
        page_actions.select("url", "action")
        .union(endpoint_actions.select("url", "action"))
        .filter("action IS NOT NULL")
    )
    by_component = matched_urls.join(
        members, normalize_url("url") == col("node")
    ).groupBy("component")
    component_status = by_component.agg(
        bool_and(col("action") == BLOCK).alias("blocked"),
        F.min("url").alias("blocked_via"),
    )
    return skew_join_aggregate(
        members, component_status.filter("blocked"), "component"
    ).select("node", "blocked_via")
