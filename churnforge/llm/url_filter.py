"""URL allowlist and blocklist filtering with alias resolution, using only DataFrame functions.

A blocked site is often reachable under other URLs: shorteners, mirrors, old domains. Redirects and canonical links
connect these URLs in an alias graph, and a block propagates through each connected component.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.components import connected_components
from churnforge.llm.documents import lower_ascii, with_struct_fields
from churnforge.llm.urls import resolve_url, url_host, normalize_url, url_path
from churnforge.operators.joins import Lookup, join_lookup
from churnforge.operators.reshape import create_literal_df
from churnforge.operators.selection import unique_column_name
from churnforge.runtime.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

# Also match comments and scripts so that tags inside them are skipped.
_LINK_AND_META_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*))"
)
_CANONICAL = r"""(?is)^link(?=.*?\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH = r"""(?is)^meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""
# Maximum number of labels in a domain name.
_MAX_LABELS = 127
# Maximum rules per domain to scan linearly for each URL. Larger rule sets are joined on path prefix.
_LISTED_RULES = 100


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for `classify_urls` from a small set of `(verdict, host, path)` tuples."""
    return create_literal_df(spark, rules, "verdict string, host string, path string")


def extract_page_aliases(pages: DataFrame) -> DataFrame:
    """Return `url, target` for each canonical link and meta refresh redirect in the `html` column."""
    tags = pages.select(
        "url",
        F.explode(F.regexp_extract_all("html", F.lit(_LINK_AND_META_TAGS))).alias(
            "tag"
        ),
    )
    link = F.concat(
        F.regexp_extract("tag", _CANONICAL, 1), F.regexp_extract("tag", _REFRESH, 1)
    )
    links = tags.select(
        "url", F.replace(link, F.lit("&amp;"), F.lit("&")).alias("link")
    ).filter("link != ''")
    return links.select("url", resolve_url(F.col("url"), F.col("link")).alias("target"))


def classify_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the matching `rule`, and a `verdict`.

    `rules` has `verdict` (allow or block), `host` and `path`, and may be of any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match wins, and ties resolve to allow.
    `aliases` has `url` and `target`, taken from `extract_page_aliases`, a crawler's redirect log, or both.

    A URL that matches a rule gets that rule's verdict, so an explicit allow takes precedence over any alias. An
    unmatched URL has a null `rule`. It is blocked if a rule blocks any URL in its alias component, even one absent
    from `pages`, and allowed otherwise. URLs with the same `normalize_url` value are the same node.

    A null URL, or one without `://`, has an empty host and path, has no aliases and is allowed. Duplicate rows
    get the same verdict. A rule without a host matches nothing, and one without a path matches every path. A verdict
    other than allow or block raises an error. Aliases may contain self-loops and cycles, and any input may be empty.
    """
    result_col = unique_column_name("judgement", pages)
    return with_struct_fields(
        _with_classification(pages, result_col, rules, aliases), F.col(result_col)
    ).drop(result_col)


def drop_blocked(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the rows that `classify_urls` allows, unchanged."""
    result_col = unique_column_name("judgement", pages)
    return (
        _with_classification(pages, result_col, rules, aliases)
        .filter(F.col(result_col)["verdict"] == ALLOW)
        .drop(result_col)
    )


def _with_classification(
    pages: DataFrame, name: str, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    edges = checkpoint(aliases.select("url", "target"))
    alias_urls = _parse_urls(
        edges.select(F.explode(F.array("url", "target")).alias("url"))
    )
    page_urls = _parse_urls(pages.select(F.struct("*").alias("row"), "url"))
    lookups = _build_rule_lookups(
        page_urls.select("host", "path").union(alias_urls.select("host", "path")),
        _key_rules_by_domain(rules),
    )
    blocked = _find_blocked_aliases(edges, _with_rule(alias_urls, lookups)).withColumn(
        "inherited", F.lit(BLOCK)
    )

    joined = join_lookup(_with_rule(page_urls, lookups), blocked, ["node"], "left")
    verdict = F.coalesce("rule.verdict", "inherited", F.lit(ALLOW))
    classification = F.struct(
        "host", "path", F.col("rule.name").alias("rule"), verdict.alias("verdict")
    )
    return joined.select("row.*", classification.alias(name))


def _parse_urls(urls: DataFrame) -> DataFrame:
    url = F.col("url")
    return urls.withColumns(
        {"host": url_host(url), "path": url_path(url), "node": normalize_url(url)}
    )


def _domain_suffixes(host: Column) -> Column:
    """Return an array of the host and all its parent domains."""
    num_labels = F.least(F.size(F.split(host, r"\.")), F.lit(_MAX_LABELS))
    return F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda n: F.call_function("substring_index", host, F.lit("."), -n),
    )


def _key_rules_by_domain(rules: DataFrame) -> DataFrame:
    """Return `domain, rule`, where the `rule` struct with the highest precedence sorts first."""
    domain = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = F.col("verdict").isin(ALLOW, BLOCK)
    verdict = F.when(is_valid, F.col("verdict")).otherwise(
        F.raise_error("a rule's verdict must be allow or block")
    )
    name = F.concat(domain, path)
    rule = F.struct(
        (-F.length(name)).alias("rank"),
        verdict.alias("verdict"),
        name.alias("name"),
        path.alias("path"),
    )
    return rules.filter(domain != "").select(domain.alias("domain"), rule.alias("rule"))


def _build_rule_lookups(urls: DataFrame, rules: DataFrame) -> list[Lookup]:
    """Build lookups of small candidate `rules` arrays that together contain every match for each `host` and `path`.

    Most rules are collected per host. Domains with more than `_LISTED_RULES` rules are never collected in full:
    each URL path is truncated to the domain's distinct rule path lengths, and these prefixes are used as join keys.
    """

    def collect_rules(candidates: DataFrame, *join_keys: str) -> Lookup:
        return Lookup(
            candidates.groupBy(*join_keys).agg(F.collect_set("rule").alias("rules")),
            join_keys,
        )

    domain_stats = rules.groupBy("domain").agg(
        F.count("*").alias("n"), F.collect_set(F.length("rule.path")).alias("lengths")
    )
    large_domains = Lookup(
        domain_stats.filter(F.col("n") > _LISTED_RULES).drop("n"), ["domain"]
    )
    domain = F.explode(_domain_suffixes(F.col("host")))
    hosts = urls.select("host").distinct().withColumn("domain", domain)
    host_lookup = collect_rules(
        join_lookup(hosts, large_domains.join(rules, "anti"), ["domain"]), "host"
    )
    if not large_domains.row_count:
        return [host_lookup]
    prefix_lengths = large_domains.join(urls.withColumn("domain", domain)).withColumn(
        "cut", F.explode("lengths")
    )
    prefixes = prefix_lengths.filter("cut <= length(path)").selectExpr(
        "host", "path", "domain", "left(path, cut) AS prefix"
    )
    prefix_rules = large_domains.join(rules, "semi").withColumn(
        "prefix", F.col("rule.path")
    )
    return [
        host_lookup,
        collect_rules(
            join_lookup(prefixes, prefix_rules.distinct(), ["domain", "prefix"]),
            "host",
            "path",
        ),
    ]


def _with_rule(urls: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    matching_rules = F.filter(
        "rules", lambda rule: F.col("path").startswith(rule["path"])
    )
    result = urls.withColumn("rule", F.lit(None))
    for lookup in lookups:
        result = (
            lookup.join(result, "left")
            .withColumn("rule", F.least("rule", F.array_min(matching_rules)))
            .drop("rules")
        )
    return result


def _find_blocked_aliases(edges: DataFrame, alias_urls: DataFrame) -> DataFrame:
    """Return every `node` whose connected component contains a URL blocked by a rule."""
    roots = connected_components(
        edges.select(normalize_url(F.col("url")), normalize_url(F.col("target")))
    )
    is_blocked = F.bool_or(F.col("rule.verdict") == BLOCK).alias("blocked")
    nodes = alias_urls.filter("node IS NOT NULL").groupBy("node").agg(is_blocked)
    components = checkpoint(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    return join_lookup(
        components,
        components.filter("blocked").select("root").distinct(),
        ["root"],
        "semi",
    ).select("node")
