"""SQL expressions for validating and classifying predicted probabilities."""

from wardcast.functions.sql import literal
from wardcast.settings import DECISION_THRESHOLD, RiskBands


def is_valid_probability(probability: str) -> str:
    """Return true if ``probability`` is in [0, 1]. Failed scores appear as null, NaN or out-of-range values."""
    return (
        f"({probability} IS NOT NULL AND {probability} >= 0D AND {probability} <= 1D)"
    )


def predict_label(probability: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Return 1 if ``probability`` is at or above ``threshold``, 0 if below, and null if it is null."""
    return f"CAST({probability} >= {literal(threshold)} AS BIGINT)"


def risk_category(probability: str, bands: RiskBands) -> str:
    """Bucket ``probability`` as High, Moderate or Low, with inclusive lower bounds. Invalid scores return null."""
    return f"""CASE
        WHEN NOT {is_valid_probability(probability)} THEN NULL
        WHEN {probability} >= {literal(bands.high)} THEN 'High'
        WHEN {probability} >= {literal(bands.moderate)} THEN 'Moderate'
        ELSE 'Low' END"""
