"""Detect credentials in text using regex patterns and proximity rules.

Strong patterns are reported on their own. Weak patterns, such as a user name, server address or random-looking
token, are reported only when a complementary match is nearby. All processing runs in the JVM, and only
positions are stored or shuffled, never the secrets themselves.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr, transform

from wardcast.functions.sql import literal, summarize
from wardcast.llm.corpus import ROW_KEY, with_hash_join_hint
from wardcast.sources.scratch import materialize


class Detector(NamedTuple):
    """A regex pattern and the ``role`` of its matches in a credential: 'identifier', 'secret' or 'endpoint'.

    A match is strong if the detector is strong and capture ``group`` has at least ``min_length`` characters.
    Shorter matches are weak candidates of kind ``short_<kind>``. ``cue`` is a cheap prefilter pattern that
    every match contains, so texts without it can be skipped.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    group: int = 0
    min_length: int = 0
    cue: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/_-]"

STRONG_DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        group=2,
        min_length=8,
        cue="[:=]",
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{12,}", strong=True),
    Detector("hex", "secret", "[0-9a-f]{32,}", strong=True),
)
WEAK_DETECTORS = (
    Detector(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:client|app|key)_?id){_ASSIGNMENT}[\w.@-]+",
    ),
    Detector(
        "email", "identifier", r"(?<![\w.+-])[\w.+-]++@[\w-]++\.[\w.-]*\w", cue="@"
    ),
    Detector(
        "opaque",
        "secret",
        rf"(?<!{_BASE64})(?={_BASE64}{{24}})(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z])(?={_BASE64}*\d){_BASE64}+=*",
        cue=r"\d",
    ),
    Detector(
        "endpoint",
        "endpoint",
        rf"""(?i)(?<![a-z0-9])(?:[a-z]{{2,12}}+://[^\s"'<>]+|(?:host|server|endpoint){_ASSIGNMENT}[\w.:/-]+)""",
    ),
    Detector(
        "address",
        "endpoint",
        r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?(?!\.?\d)",
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

# A blank line or a [section] header starts a new scope.
SCOPE_BREAK = Detector(
    "break", "break", r"\n[\x20\t\r]*(?:\[[^\]\n]{1,80}\][\x20\t\r]*)?(?=\n)"
)
MAX_LINK_DISTANCE = 200


def _match_condition(detector: Detector) -> str:
    return " AND ".join(
        f"text RLIKE {literal(pattern)}"
        for pattern in (detector.cue, detector.pattern)
        if pattern
    )


def _hit_expr(detector_index: int, detector: Detector) -> str:
    """Build a SQL struct of detector metadata and the lengths of its matches, capture groups and preceding gaps."""

    def lengths_expr(array_expr: str) -> str:
        return f"transform({array_expr}, part -> length(part))"

    pattern = literal(detector.pattern)
    group_lengths = lengths_expr(
        f"regexp_extract_all(text, {pattern}, {detector.group})"
    )
    return f"""struct(
        {detector_index} AS detector, {literal(detector.kind)} AS kind, {literal(detector.role)} AS role,
        {literal(detector.strong)} AS strong, {detector.min_length} AS min_length,
        {lengths_expr(f"split(text, {pattern})")} AS gap,
        {lengths_expr(f"regexp_extract_all(text, {pattern}, 0)")} AS length,
        {group_lengths if detector.min_length else "CAST(array() AS ARRAY<INT>)"} AS group_length)"""


def _match_lengths(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return the ``hits`` array for each row, with one struct per matching detector.

    Every linked pair includes a secret, so texts without one are scanned only with the strong detectors.
    """
    secret_conditions = [
        _match_condition(detector)
        for detector in detectors
        if detector.role == "secret"
    ]
    flagged_df = docs.selectExpr(
        f"{ROW_KEY} AS row_key",
        "text",
        f"{' OR '.join(secret_conditions) or 'false'} AS has_secret",
    )
    hit_exprs = []
    for detector_index, detector in enumerate(detectors):
        precondition = (
            "true" if detector.strong and detector.role != "secret" else "has_secret"
        )
        hit_exprs.append(
            f"IF({precondition} AND {_match_condition(detector)}, {_hit_expr(detector_index, detector)}, NULL)"
        )
    return flagged_df.selectExpr(
        "row_key", f"array_compact(array({', '.join(hit_exprs)})) AS hits"
    )


def _explode_matches(hits_df: DataFrame) -> DataFrame:
    """Return one row per match with its span and scope, dropping weak matches that start inside a strong one."""
    end_expr = "sum(gap + length) OVER (PARTITION BY row_key, detector ORDER BY nth)"
    running_window = "OVER (PARTITION BY row_key ORDER BY start)"
    length_columns = "gap, length, group_length"
    return (
        hits_df.where("size(hits) > 0")
        .dropDuplicates(["row_key"])
        .selectExpr("row_key", "inline(hits)")
        .selectExpr(
            f"* EXCEPT ({length_columns})",
            f"posexplode(arrays_zip({length_columns})) AS (nth, measured)",
        )
        .selectExpr(
            "*",
            "measured.*",
            "coalesce(measured.group_length, 0) >= min_length AS long_enough",
        )
        .where("length IS NOT NULL")
        .selectExpr(
            "row_key",
            "detector",
            "IF(long_enough, kind, 'short_' || kind) AS kind",
            "role",
            "strong AND long_enough AS strong",
            f"{end_expr} - length AS start",
            f"{end_expr} AS end",
        )
        .selectExpr(
            "*",
            f"count_if(role = 'break') {running_window} AS scope",
            f"max(IF(strong, end, 0)) {running_window} AS taken",
        )
        .where("role != 'break' AND (strong OR taken <= start)")
        .drop("taken")
    )


def _find_linked_weak_matches(matches_df: DataFrame, reach: int) -> DataFrame:
    """Return weak matches that have a complementary match in the same scope within ``reach`` code points.

    The range join runs as an equi-join on position bins, so each match is compared only with nearby matches.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = f"greatest(start - {margin}, 0) DIV {reach + 1}"
        last_bin = f"(end + {margin}) DIV {reach + 1}"
        return df.selectExpr(
            "*", f"explode(sequence({first_bin}, {last_bin})) AS stretch"
        )

    weak_df = explode_bins(matches_df.where("NOT strong"), reach).alias("weak")
    other_df = explode_bins(matches_df, 0).alias("other")
    join_condition = f"""
        weak.row_key = other.row_key AND weak.scope = other.scope AND weak.stretch = other.stretch
        AND (weak.role = 'secret') != (other.role = 'secret')
        AND greatest(other.start - weak.end, weak.start - other.end) BETWEEN 0 AND {reach}"""
    return weak_df.join(other_df, expr(join_condition), "left_semi").drop("stretch")


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return ``doc_id`` and credential ``spans`` per row. Each span has ``start``, ``kind``, ``end`` and ``strong``.

    Positions are zero-based code point offsets, and ``end`` is exclusive. Spans are sorted by start, then by
    detector order. Each detector's matches are leftmost and non-overlapping. Strong matches are
    always reported. A weak secret requires an identifier or endpoint in the same scope and within ``reach``
    code points; a weak identifier or endpoint likewise requires a secret.

    Null and empty texts have no spans. Long texts are never truncated. Each row is scanned
    independently, even if its id is null or duplicated.
    """
    hits_df = materialize(_match_lengths(docs, [*detectors, SCOPE_BREAK]))
    matches_df = materialize(_explode_matches(hits_df))
    reported_df = matches_df.where("strong").unionByName(
        _find_linked_weak_matches(matches_df, reach)
    )
    sorted_spans_expr = (
        "array_sort(collect_set(struct(start, detector, kind, end, strong))) AS spans"
    )
    spans_df = materialize(summarize(reported_df, ["row_key"], sorted_spans_expr))
    spans = transform(
        coalesce("spans", array()), lambda span: span.dropFields("detector")
    )
    return hits_df.join(with_hash_join_hint(spans_df), "row_key", "left").select(
        "row_key.doc_id", spans.alias("spans")
    )
