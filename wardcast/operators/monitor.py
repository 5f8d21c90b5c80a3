"""Risk monitoring tables: rankings, alert counts and representative cases for review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardcast.functions.numeric import round_double
from wardcast.functions.risk import risk_category, is_valid_probability
from wardcast.functions.sql import literal, summarize
from wardcast.functions.text import format_percent
from wardcast.operators.ordering import build_value_order, with_rank
from wardcast.settings import DECISION_THRESHOLD, RiskBands

CASE_TYPES = ("true_positive", "false_negative")
TOP_RISK_STAYS = 20


def with_risk_rank(
    scores_df: DataFrame, by: Sequence[str], key: str = "stay_id"
) -> DataFrame:
    """Add a 1-based ``risk_rank``, ordered by descending probability with ties broken by the numeric ``key``.

    Rows with an invalid score are kept, with a null probability and rank.
    """
    cleaned_df = scores_df.withColumn(
        "probability",
        expr(f"IF({is_valid_probability('probability')}, probability, NULL)"),
    )
    ranked_df = with_rank(
        cleaned_df,
        by,
        build_value_order(cleaned_df, "coalesce(-probability, 1D)", key),
        "_place",
    )
    return ranked_df.selectExpr(
        *scores_df.columns, "IF(probability IS NULL, NULL, _place) AS risk_rank"
    )


def with_risk_category(
    scores_df: DataFrame, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Add ``risk_category``: High, Moderate or Low."""
    return scores_df.selectExpr(
        "*", f"{risk_category('probability', bands)} AS risk_category"
    )


def build_risk_ranking(
    scores_df: DataFrame, by: Sequence[str], bands: RiskBands = RiskBands()
) -> DataFrame:
    """Return every scored stay with its rank within the group, risk category and formatted risk percentage."""
    ranked_df = with_risk_rank(scores_df.selectExpr(*by, "stay_id", "probability"), by)
    return with_risk_category(ranked_df, bands).selectExpr(
        "*", f"{format_percent('probability')} AS risk_text"
    )


def select_top_risk(
    scores_df: DataFrame, by: Sequence[str], k: int = TOP_RISK_STAYS
) -> DataFrame:
    """Return the top ``k`` valid scores per group, with ``risk_rank``. Each task shuffles only its local top ``k``."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    rank_expr = f"row_number() OVER ({partition_clause} ORDER BY probability DESC, stay_id) AS _place"
    top_df = (
        scores_df.where(is_valid_probability("probability"))
        .selectExpr("*", rank_expr)
        .where(f"_place <= {k}")
    )
    return top_df.selectExpr(*scores_df.columns, "CAST(_place AS BIGINT) AS risk_rank")


def select_stays(
    scores_df: DataFrame, by: Sequence[str], stay_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return the valid scores of the selected stays, with ``risk_rank`` computed over the selection in each group.

    Stays are selected by the ``stay_id`` column of ``stay_ids_df``, defaulting to the top ``TOP_RISK_STAYS`` by risk.
    """
    if stay_ids_df is None:
        return select_top_risk(scores_df, by)
    return with_risk_rank(
        scores_df.where(is_valid_probability("probability")).join(
            stay_ids_df, "stay_id", "left_semi"
        ),
        by,
    )


def aggregate_risk_bands(
    scores_df: DataFrame, by: Sequence[str], bands: RiskBands = RiskBands()
) -> DataFrame:
    """Compute risk band counts, the invalid score count and the maximum score per group, in batch or streaming."""
    return summarize(
        with_risk_category(scores_df, bands),
        by,
        *(
            f"count_if(risk_category = '{band}') AS n_{band.lower()}"
            for band in ("High", "Moderate", "Low")
        ),
        "count_if(risk_category IS NULL) AS n_unusable",
        "max(IF(risk_category IS NULL, NULL, probability)) AS max_probability",
    )


def summarize_risk_bands(
    scores_df: DataFrame, by: Sequence[str], bands: RiskBands = RiskBands()
) -> DataFrame:
    """Count the monitored stays in each risk band per group, and set ``alert`` if any stay is high risk."""
    count_cols = ("n_unusable", "n_high", "n_moderate", "n_low")
    return aggregate_risk_bands(scores_df, by, bands).selectExpr(
        *by,
        "n_high + n_moderate + n_low AS n_monitored",
        *count_cols,
        "n_high > 0 AS alert",
    )


def select_representative_cases(
    scored_df: DataFrame,
    by: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
    tie_decimals: int | None = None,
) -> DataFrame:
    """Return the highest-scoring true positive and the lowest-scoring false negative per group, where they exist.

    Ties are broken by the lowest ``stay_id``. If ``tie_decimals`` is set, scores are rounded to that many
    decimal places for comparison.
    """
    is_alert = f"probability >= {literal(threshold)}"
    score_expr = (
        "probability"
        if tie_decimals is None
        else round_double("probability", tie_decimals)
    )
    positives_df = scored_df.where(
        f"outcome = 1 AND {is_valid_probability('probability')}"
    ).selectExpr(
        *by,
        f"IF({is_alert}, '{CASE_TYPES[0]}', '{CASE_TYPES[1]}') AS case_type",
        f"struct(IF({is_alert}, -{score_expr}, {score_expr}) AS extremity, stay_id, probability) AS candidate",
    )
    cases_df = summarize(
        positives_df,
        [*by, "case_type"],
        "min(candidate) AS pick",
        "count(*) AS n_candidates",
    )
    return cases_df.selectExpr(
        *by, "case_type", "pick.stay_id", "pick.probability", "n_candidates"
    )
