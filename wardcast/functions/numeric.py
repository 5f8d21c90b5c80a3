"""Numeric SQL expressions that behave the same with ANSI mode on or off."""

import sys

from wardcast.functions.sql import literal


def has_value(value: str) -> str:
    """Return true if ``value`` is neither null nor NaN, both of which count as missing."""
    return f"({value} IS NOT NULL AND NOT isnan({value}))"


def flag(condition: str) -> str:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return f"IF({condition}, 1L, 0L)"


def binary_encode(column: str, positive_value: str) -> str:
    """Return 1 if ``column`` equals ``positive_value``, otherwise 0 (including for null)."""
    return flag(f"{column} = {literal(positive_value)}")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null if either operand is null or the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def share(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if either operand is null or the denominator is 0."""
    return f"coalesce({safe_divide(numerator, denominator)}, 0D)"


def clamp(value: str, low: str, high: str) -> str:
    """Clamp ``value`` to ``[low, high]``, e.g. to keep a rounded mean between the minimum and maximum."""
    return f"least(greatest({value}, {low}), {high})"


def round_double(value: str, decimals: int) -> str:
    """Round ``value`` in floating point, avoiding the per-row decimal conversion of the built-in ``round``.

    Values too large to represent that many decimal places are returned unchanged.
    """
    scale = literal(10.0**decimals)
    return f"IF(abs({value}) < {literal(2**52 / 10**decimals)}, rint(({value}) * {scale}) / {scale}, {value})"


def double_to_sortable_long(value: str) -> str:
    """Encode a double as an order-preserving BIGINT, with distinct finite values mapped to distinct keys.

    SQL cannot read a double's bits, so the exponent and mantissa are derived with exact arithmetic and packed
    together. The logarithm is biased upwards; if the exponent overshoots, the mantissa falls just below 1, where
    doubles are twice as dense. Infinity is treated as the largest finite double.
    """
    magnitude = f"least(abs({value}), {literal(sys.float_info.max)})"
    exponent = clamp(f"floor(log2({magnitude}) + 1e-9)", "-1022", "1023")
    mantissa = f"({magnitude} * pow(2, -{exponent}))"
    bits = f"shiftleft({exponent} + 1023, 52) + bigint(least({mantissa}, 2 * {mantissa} - 1) * {literal(2.0**52)})"
    return f"(bigint(signum({value})) * ({bits}))"


def sigmoid(log_odds: str) -> str:
    """Convert ``log_odds`` to a probability. Extreme values saturate at 0 or 1 rather than producing NaN."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def random_sort_key(key: str, seed: int, salt: str) -> str:
    """Return a 64-bit hash key for a deterministic pseudorandom row order that does not depend on partitioning.

    Different salts produce independent orderings.
    """
    return f"xxhash64({literal(salt)}, {literal(seed)}, {key})"
