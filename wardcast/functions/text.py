"""SQL expressions that format feature names and numbers for display."""

from wardcast.functions.numeric import round_double

MONITORING_TYPES = {
    "_count": "measurement_frequency",
    "_missing": "missingness_indicator",
}


def format_fixed_point(number: str, decimals: int) -> str:
    """Format ``number`` without thousands separators, rounding its exact value half to even."""
    return f"format_number({number}, '{'0.' + '0' * decimals if decimals else '0'}')"


def format_percent(probability: str) -> str:
    """Format a probability as a percentage, e.g. 0.875 as ``87.5%``."""
    return f"concat({format_fixed_point(f'abs({probability}) * 100', 1)}, '%')"


def format_value(value: str, is_integer: str, unit: str) -> str:
    """Format a feature value with its unit, using fewer decimals for larger magnitudes. Null becomes ``Missing``."""
    rounded = round_double(value, 9)
    formatted = f"""CASE
        WHEN {is_integer} THEN CAST(CAST(rint({rounded}) AS BIGINT) AS STRING)
        WHEN abs({rounded}) >= 100 THEN {format_fixed_point(rounded, 0)}
        WHEN abs({rounded}) >= 10 THEN {format_fixed_point(rounded, 1)}
        ELSE {format_fixed_point(rounded, 2)} END"""
    return f"IF({value} IS NULL, 'Missing', concat_ws(' ', {formatted}, nullif({unit}, '')))"


def feature_type(feature: str) -> str:
    """Classify a feature by suffix as a measurement frequency, missingness indicator, or clinical or static value."""
    branches = " ".join(
        f"WHEN endswith({feature}, '{suffix}') THEN '{kind}'"
        for suffix, kind in MONITORING_TYPES.items()
    )
    return f"CASE {branches} ELSE 'clinical_or_static_value' END"
