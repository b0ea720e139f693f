"""Apply allow and block rules to URLs and propagate the verdicts to their aliases.

Redirects and canonical links indicate that two URLs serve the same content. The connected components of those links
form alias classes, and blocking one URL in a class also blocks the members that match no rule.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.llm.scratch import scratch_tables, store

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
_CANONICAL_TAG = r"""(?i)<link(?=[^<>]*?\srel\s*=\s*["']?canonical\b)[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta(?=[^<>]*?\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
_TAG_TARGET = r"""(?i)[\s;"'](?:href|url)\s*=\s*["']?([^\s"'>]*)"""
# URL parts that sites commonly remove by redirect, in order: mirror subdomains, tracking parameters, leftover query
# separators, and index files or trailing slashes.
_NORMALIZATION_PATTERNS = (
    r"(?<=^://)(?:www|m)\.(?=[^/?]*\.)",
    r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?",
    r"[?&]\z",
    r"/(?:index\.html?)?(?=\?|\z)",
)
# A DNS name has at most this many labels, so no rule can match a longer suffix.
_MAX_LABELS = 127


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Rules written as ``("block", "example.com/de/")``, as the table that ``judge_urls`` takes."""
    rows = []
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is '{ALLOW}' or '{BLOCK}', not {verdict!r}")
        host, slash, path = rule.partition("/")
        rows.append(F.struct(F.lit(host), F.lit(slash + path), F.lit(verdict)))
    rule_array = F.array(*rows).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, reason and alias_class per row of ``pages`` (page_id, url, html).

    A rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match takes precedence, with ties resolved to allow. A page with no matching rule inherits from its aliases:
    an explicit allow overrides a block, and with neither the page is allowed. ``reason`` is 'rule', 'alias' or
    'default' accordingly, and ``alias_class`` is the representative URL of the page's class.

    Aliases come from ``redirects`` (source and target URLs), from canonical links and refresh tags in the HTML, and
    from normalizing mirror hosts, tracking parameters and index files. They need not appear in ``pages``.

    A URL that is null or lacks '://' has an empty host and path, no rule and no aliases. Null HTML has no links, and
    rules or redirects containing a null are ignored. Duplicate rows are preserved. URLs and HTML may be any length.
    Empty input returns no rows, and other columns are not read.
    """
    with scratch_tables(pages.sparkSession) as materialize:
        parsed = materialize(
            pages.select(
                "page_id",
                "url",
                _strip_scheme_and_fragment("url").alias("node"),
                _extract_alias_links("html").alias("links"),
            )
        )
        valid_pages = parsed.frame.filter("node IS NOT NULL")
        components = connected_components(_build_alias_edges(valid_pages, redirects))
        nodes = valid_pages.select("node").distinct().join(components, "node", "full")
        node_verdicts = materialize(
            _match_longest_rule(
                nodes.withColumn("component", F.coalesce("component", "node")), rules
            )
        ).frame
        # 'allow' sorts before 'block', so the minimum gives it precedence.
        component_verdicts = materialize(
            node_verdicts.groupBy("component").agg(F.min("ruled").alias("inherited"))
        ).frame
        classified = valid_pages.join(
            node_verdicts.join(component_verdicts, "component"), "node"
        )
        all_pages = classified.unionByName(
            parsed.frame.filter("node IS NULL"), allowMissingColumns=True
        )
        reason = "CASE WHEN ruled IS NOT NULL THEN 'rule' WHEN inherited IS NOT NULL THEN 'alias' ELSE 'default' END"
        verdicts = all_pages.select(
            "page_id",
            _extract_host("url").alias("host"),
            _extract_url_part("url", 2).alias("path"),
            "rule",
            F.coalesce("ruled", "inherited", F.lit(ALLOW)).alias("verdict"),
            F.expr(reason).alias("reason"),
            F.substr("component", F.lit(len("://") + 1)).alias("alias_class"),
        )
        return store(verdicts).frame


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, group), F.lit(""))


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _extract_host(url: Column | str) -> Column:
    return _lower_ascii(_extract_url_part(url, 1))


def _strip_scheme_and_fragment(url: Column | str) -> Column:
    """Strip the scheme and fragment, which do not affect the content served. Return null if there is no host."""
    return F.when(
        _extract_host(url) != "",
        F.concat(
            F.lit("://"),
            _extract_host(url),
            _extract_url_part(url, 2),
            _extract_url_part(url, 3),
        ),
    )


def _extract_alias_links(html_col: str) -> Column:
    tags = [
        F.regexp_extract(html_col, pattern, 0)
        for pattern in (_CANONICAL_TAG, _REFRESH_TAG)
    ]
    targets = [
        F.replace(F.regexp_extract(tag, _TAG_TARGET, 1), F.lit("&amp;"), F.lit("&"))
        for tag in tags
    ]
    return F.filter(F.array(*targets), lambda target: target != "")


def _resolve_link(link: Column, base_url_col: str) -> Column:
    """Resolve a link to an absolute URL. Return null for fragment-only links and non-HTTP schemes such as mailto."""
    origin = F.concat(F.lit("://"), _extract_host(base_url_col))
    path = _extract_url_part(base_url_col, 2)
    segments = F.split(path, "/")
    parent_levels = F.regexp_count(
        F.regexp_extract(link, r"^[./]*", 0), F.lit(r"\.\./")
    )
    directory = F.array_join(
        F.slice(
            segments, 1, F.greatest(F.size(segments) - 1 - parent_levels, F.lit(1))
        ),
        "/",
    )
    return (
        F.when(link.rlike(r"(?i)^https?://"), link)
        .when(link.rlike(r"^(?:#|[A-Za-z][\w+.-]*:)"), None)
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, path, link))
        .otherwise(
            F.concat(
                origin, directory, F.lit("/"), F.regexp_replace(link, r"^[./]*/", "")
            )
        )
    )


def _build_alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    links = pages.select("node", F.explode("links").alias("link"))
    edges = links.select(
        F.col("node").alias("a"),
        _strip_scheme_and_fragment(_resolve_link(F.col("link"), "node")).alias("b"),
    )
    if redirects is not None:
        edges = edges.union(
            redirects.select(
                _strip_scheme_and_fragment("source"),
                _strip_scheme_and_fragment("target"),
            )
        )
    normalized_url = F.col("node")
    for pattern in _NORMALIZATION_PATTERNS:
        normalized_url = F.regexp_replace(normalized_url, pattern, "")
    nodes = pages.select("node").union(edges.selectExpr("explode(array(a, b))"))
    return edges.union(nodes.select("node", normalized_url))


def _match_longest_rule(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its verdict (``ruled``) by joining on every host suffix."""
    valid_rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
    valid_rules = valid_rules.select(
        _lower_ascii("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        "verdict",
    )
    label_counts = F.sequence(
        F.lit(1), F.least(F.regexp_count("host", F.lit(r"\.")) + 1, F.lit(_MAX_LABELS))
    )
    parsed = nodes.withColumns(
        {"host": _extract_host("node"), "path": _extract_url_part("node", 2)}
    )
    suffixes = parsed.withColumn("labels", F.explode(label_counts))
    join_condition = F.expr(
        "substring_index(host, '.', -labels) = rule_host AND startswith(path, rule_path)"
    )
    matches = suffixes.join(valid_rules, join_condition, "left").withColumn(
        "rule", F.concat("rule_host", "rule_path")
    )
    best_match_expr = "min(if(rule IS NULL, NULL, struct(-length(rule) AS brevity, verdict, rule))) AS best"
    best_matches = matches.groupBy("node", "component").agg(F.expr(best_match_expr))
    return best_matches.selectExpr(
        "node", "component", "best.rule", "best.verdict AS ruled"
    )
