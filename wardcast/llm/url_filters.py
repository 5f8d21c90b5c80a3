"""Allow or block pages by URL, using rule lists of any size.

Each URL is expanded into every host suffix and path prefix that a rule could match, so that matching
is an equi-join on short hash prefixes. Everything here runs in the JVM.
"""

from pyspark.sql import DataFrame

from wardcast.functions.sql import array_literal, literal, summarize
from wardcast.llm.corpus import ascii_lower
from wardcast.operators.joins import skew_aware_join
from wardcast.sources.scratch import materialize

RULE_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}

# Captures the host and the path after the first "://".
URL_PATTERN = "://([^/?#]*)([^?#]*)"
PREFIX_BYTES = 4


def _with_hash_columns(df: DataFrame, expression: str, digest_col: str) -> DataFrame:
    """Add the SHA-256 digest of ``expression`` as ``digest_col``, and its leading bytes as the integer ``prefix``."""
    hashed_df = df.selectExpr("*", f"unhex(sha2({expression}, 256)) AS {digest_col}")
    return hashed_df.selectExpr(
        "*",
        f"bigint(conv(hex(substring({digest_col}, 1, {PREFIX_BYTES})), 16, 10)) AS prefix",
    )


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Return one row per distinct rule, with its hashes, host label count, path length and trailing-slash flag."""
    valid_rules = rules.where("host IS NOT NULL AND verdict IN ('allow', 'block')")
    normalized_rules = valid_rules.selectExpr(
        f"{ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    distinct_rules = summarize(
        normalized_rules, ["host", "path"], "bool_or(verdict = 'block') AS blocks"
    ).selectExpr(
        "host || path AS rule",
        "blocks",
        "size(split(host, '[.]')) AS labels",
        "length(path) AS cut",
        "endswith(path, '/') AS at_slash",
    )
    return materialize(_with_hash_columns(distinct_rules, "rule", "rule_digest"))


def _expand_url_expressions(urls: DataFrame, index: DataFrame) -> DataFrame:
    """Explode each URL into hashed (host suffix, path prefix) pairs, limited to lengths that occur in the rules."""
    label_counts, slash_path_lengths, other_path_lengths = (
        array_literal(lengths, "int")
        for lengths in index.selectExpr(
            "collect_set(labels)",
            "collect_set(cut) FILTER (WHERE at_slash)",
            "collect_set(cut) FILTER (WHERE NOT at_slash)",
        ).first()
    )
    suffixes_expr = f"transform(filter({label_counts}, n -> n <= size(labels)), n -> array_join(slice(labels, -n, n), '.'))"
    slash_lengths_expr = (
        f"filter({slash_path_lengths}, n -> substring(path, n, 1) = '/')"
    )
    other_lengths_expr = f"filter({other_path_lengths}, n -> n <= length(path))"
    expanded_df = (
        urls.selectExpr("host", "path", "split(host, '[.]') AS labels")
        .selectExpr("host", "path", f"explode({suffixes_expr}) AS suffix")
        .selectExpr(
            "*",
            f"explode(array_union({slash_lengths_expr}, {other_lengths_expr})) AS cut",
        )
    )
    return _with_hash_columns(
        expanded_df, "suffix || left(path, cut)", "digest"
    ).select("host", "path", "digest", "prefix")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for every page.

    ``rules`` has the columns of RULE_SCHEMA. A rule matches its host and all subdomains if the page's path
    starts with the rule's path. The longest rule wins; ties go to 'block', then to the lexicographically
    greater rule. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks "://" has an empty host and path. The number of lookup expressions does not
    grow with URL length. Duplicate pages and null ids are preserved. A rule with a null path matches every
    path; rules with a null host or an unknown verdict are ignored.
    """
    index = _build_rule_index(rules)
    host_expr, path_expr = (
        f"regexp_extract(coalesce(url, ''), {literal(URL_PATTERN)}, {group})"
        for group in (1, 2)
    )
    urls = pages.selectExpr(
        "page_id", "url", f"{host_expr} AS host", f"{path_expr} AS path"
    ).selectExpr("page_id", "url", f"{ascii_lower('host')} AS host", "path")
    lookup_keys = _expand_url_expressions(urls, index)
    candidates = skew_aware_join(
        lookup_keys, index.select("prefix", "rule_digest", "rule", "blocks"), "prefix"
    )
    matches = candidates.where("digest = rule_digest")
    best_matches = summarize(
        matches, ["host", "path"], "max(struct(length(rule), blocks, rule)) AS winner"
    )
    matched_rules = materialize(
        best_matches.select("host", "path", "winner.rule", "winner.blocks")
    )
    verdict_expr = f"CASE blocks WHEN true THEN 'block' WHEN false THEN 'allow' ELSE {literal(default)} END AS verdict"
    return skew_aware_join(urls, matched_rules, ["host", "path"], "left").selectExpr(
        *urls.columns, "rule", verdict_expr
    )
