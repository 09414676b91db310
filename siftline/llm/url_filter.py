"""URL allow and block rules that propagate to page aliases, using only DataFrame operations.

Redirects, canonical links and URL normalization define edges between URLs, and each connected component groups
the aliases of one page. A URL that matches a rule gets that rule's verdict. An unmatched URL inherits the verdict
of its component, where an explicit allow takes precedence over a block, and is allowed if no alias matches either.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    left,
    lit,
    struct,
    substring_index,
    transform,
)

from siftline.errors import InvalidInput
from siftline.llm.components import connected_components
from siftline.llm.frames import left_join_null_safe, materialize, with_join_hint
from siftline.llm.urls import (
    extract_declared_links,
    extract_host,
    normalize_url,
    extract_path,
    resolve_url,
)
from siftline.sources.scratch import frees_scratch

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``action`` for each distinct ``url`` that has a match.

    A rule matches its host and all subdomains by path prefix; a null path matches any path. The longest rule takes
    precedence, with ties resolved in favour of allow. Rules are looked up with equi-joins on host suffixes and path
    prefixes, so the cost per URL doesn't grow with the number of rules.
    """
    rules = rules.selectExpr(
        "action", "lower(host) AS suffix", "coalesce(path, '') AS prefix"
    ).dropna(subset="suffix")
    rules = materialize(rules.distinct())
    max_host_labels, n_invalid = rules.selectExpr(
        "max(size(split(suffix, '[.]')))",
        f"count_if((action IN ('{ALLOW}', '{BLOCK}')) IS NOT TRUE)",
    ).first()
    if n_invalid:
        raise InvalidInput(
            f"{n_invalid} rules have an action other than {ALLOW} and {BLOCK}"
        )
    prefix_lengths = materialize(
        rules.groupBy("suffix").agg(collect_set(F.length("prefix")).alias("lengths"))
    )

    suffixes = array(
        *(
            substring_index("host", ".", -n)
            for n in range(1, (max_host_labels or 1) + 1)
        )
    )
    matches = (
        urls.select(
            "url",
            extract_host(col("url")).alias("host"),
            extract_path(col("url")).alias("path"),
        )
        .withColumn("suffix", explode(array_distinct(suffixes)))
        .join(with_join_hint(prefix_lengths), "suffix")
        .withColumn(
            "prefix", explode(transform("lengths", lambda length: left("path", length)))
        )
        .join(with_join_hint(rules), ["suffix", "prefix"])
        .selectExpr("url", "action", "suffix || prefix AS rule")
    )
    best_matches = matches.groupBy("url").agg(
        F.min(struct(-F.length("rule"), "action", "rule")).alias("best")
    )
    return best_matches.select("url", "best.rule", "best.action")


def _cluster_url_aliases(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Map every observed, linked or normalized ``url`` to the smallest URL in its connected component."""
    raw_links = pages.select(
        "url", explode(extract_declared_links(col("html"))).alias("link")
    ).filter("link != ''")
    links = raw_links.select(
        "url", resolve_url(col("url"), col("link")).alias("target")
    )
    links = materialize(
        (
            links
            if redirects is None
            else links.union(redirects.select("url", "target"))
        ).dropna()
    )

    all_urls = (
        pages.select("url")
        .union(links.selectExpr("explode(array(url, target))"))
        .dropna()
        .distinct()
    )
    normalized_urls = materialize(
        all_urls.select("url", normalize_url(col("url")).alias("target"))
    )
    components = connected_components(links.union(normalized_urls)).toDF("url", "root")
    return normalized_urls.join(components, "url", "full").selectExpr(
        "url", "coalesce(root, url) AS alias_group"
    )


@frees_scratch
def judge_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add host, path, ``rule``, ``verdict``, ``alias_group`` and ``alias_rule`` to rows of ``url`` and ``html``.

    ``rules`` follows ``RULE_SCHEMA``, and ``redirects`` holds the ``url`` and ``target`` of each redirect the crawler
    followed. ``rule`` is the URL's direct match, or null; ``alias_rule`` applies to the unmatched URLs in its group.
    A null URL, or one without ``://``, has an empty host and path. Null HTML yields no links. Redirect loops are
    handled safely, and rows with the same URL get the same verdict.
    """
    aliases = materialize(_cluster_url_aliases(pages, redirects))
    url_rules = materialize(aliases.join(match_rules(aliases, rules), "url", "left"))
    allow_first = F.min(struct("action", "rule"))
    group_rules = (
        url_rules.filter("rule IS NOT NULL")
        .groupBy("alias_group")
        .agg(allow_first.alias("shared"))
    )
    verdicts = url_rules.join(
        materialize(group_rules), "alias_group", "left"
    ).selectExpr(
        "url",
        "rule",
        "coalesce(action, shared.action) AS verdict",
        "alias_group",
        "shared.rule AS alias_rule",
    )
    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return left_join_null_safe(parsed, verdicts, {"url": col("url")}).withColumn(
        "verdict", coalesce("verdict", lit(ALLOW))
    )
