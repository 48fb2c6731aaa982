"""Rule-based URL filtering that propagates blocks to the aliases of a blocked URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.components import connected_components
from tickertone.llm.urls import extract_address, ascii_lower, extract_host, extract_path
from tickertone.operators.skew import join_skewed
from tickertone.schemas import require_columns
from tickertone.sources.workspace import materialize, staged

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = {"action": "string", "host": "string", "path": "string"}

_MAX_DNS_LABELS = 127


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    allow_covers_aliases: bool = False,
) -> DataFrame:
    """Assign an allow or block verdict to every page (``page_id``, ``url``).

    A rule (``action``, ``host``, ``path``) matches URLs on its host and all subdomains by path prefix. The longest
    match takes precedence, and ties resolve to allow. ``links`` (``source``, ``target``) are redirects and canonical
    links; their connected components form alias classes, which may include addresses that were never crawled.

    A URL that matches a rule gets that rule's verdict, so an alias cannot override an explicit allow. Any other URL
    is blocked if a rule blocks a member of its class, and allowed otherwise. With ``allow_covers_aliases``, an
    explicitly allowed member prevents blocks from propagating within its class.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null), ``verdict``,
    ``url``, ``alias_class`` (the smallest address in the class) and ``inherited_rule`` (the rule that blocked the page
    through an alias). A null or hostless URL has no rule or aliases and is allowed. Duplicate rows get the same
    verdict. A rule without a host or an action matches nothing, and one without a path matches every path. An unknown
    action raises an error, as does a rule host with more labels than DNS allows. URLs are never truncated, extra
    columns are dropped, empty input gives empty output, and every page is allowed if there are no rules.
    """
    require_columns(pages, ["page_id", "url"], "pages")
    require_columns(rules, RULES_SCHEMA, "rules")
    require_columns(links, ["source", "target"], "links")
    pages = pages.select("page_id", F.col("url").cast("string"))

    with staged(links.select("source", "target")) as links:
        components = connected_components(
            links.select(
                *[extract_address(column).alias(column) for column in links.columns]
            )
        )
        urls = pages.select("url").union(
            links.select(F.explode(F.array("source", "target")))
        )
        members = (
            _with_longest_rule(urls, rules)
            .withColumn("node", extract_address("url"))
            .join(components, "node", "left")
        )
        alias_class = F.coalesce("component", "node").alias("alias_class")
        members = materialize(
            members.select("url", "rule", "allowed", alias_class), "url-classes"
        )

    class_verdicts = (
        members.dropna()
        .groupBy("alias_class")
        .agg(
            F.min(F.when(~F.col("allowed"), F.col("rule"))).alias("blocking_rule"),
            F.bool_or("allowed").alias("has_allow"),
        )
    )
    blocked_classes = class_verdicts.filter(
        F.col("blocking_rule").isNotNull()
        & ~(F.col("has_allow") & allow_covers_aliases)
    )
    pages_with_rules = join_skewed(
        pages,
        join_skewed(members, blocked_classes, ["alias_class"], "left"),
        ["url"],
        "left",
    )
    is_allowed = F.coalesce("allowed", F.col("blocking_rule").isNull())
    return pages_with_rules.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        "url",
        "alias_class",
        F.when(F.col("rule").isNull(), F.col("blocking_rule")).alias("inherited_rule"),
    )


def _with_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``allowed`` per distinct URL. Joins on host suffix to scale to large rule sets."""
    action = F.lower("action")
    unknown_action_error = F.raise_error(
        F.concat(F.lit("unknown action in a URL rule: "), action)
    )
    label_limit_error = F.raise_error(
        F.concat(
            F.lit(f"a URL rule's host has over {_MAX_DNS_LABELS} labels: "), "host"
        )
    )
    label_count = F.size(F.split("host", r"\."))
    rules = rules.filter(action.isNotNull() & (F.col("host") != "")).select(
        F.when(label_count > _MAX_DNS_LABELS, label_limit_error)
        .otherwise(ascii_lower("host"))
        .alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        F.when(action.isin(ALLOW, BLOCK), action == ALLOW)
        .otherwise(unknown_action_error)
        .alias("allowed"),
    )
    label_counts = F.sequence(F.lit(1), F.least(label_count, F.lit(_MAX_DNS_LABELS)))
    suffixes = (
        urls.distinct()
        .select(
            "url", extract_host("url").alias("host"), extract_path("url").alias("path")
        )
        .withColumn("labels", F.explode(label_counts))
        .select("url", "path", F.expr("substring_index(host, '.', -labels) AS suffix"))
    )
    join_condition = (F.col("suffix") == F.col("domain")) & F.col("path").startswith(
        F.col("prefix")
    )
    rule = F.concat("domain", "prefix")
    best_match = F.max(F.struct(F.length(rule), "allowed", rule.alias("rule"))).alias(
        "best"
    )
    return (
        suffixes.join(rules, join_condition, "left")
        .groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.allowed")
    )
