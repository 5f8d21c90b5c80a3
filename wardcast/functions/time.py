"""SQL expressions for TIMESTAMP_NTZ arithmetic.

Differences use interval arithmetic, because ``timestampdiff`` would first convert both timestamps to the
session time zone and be off by an hour across a daylight saving transition.
"""

MICROS_PER_HOUR = 3_600_000_000
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def add_hours(timestamp: str, hours: int | str) -> str:
    """Add ``hours``, a constant or a column, to ``timestamp``."""
    return f"({timestamp} + {hours} * INTERVAL 1 HOUR)"


def whole_hours_between(start: str, end: str) -> str:
    """Return the elapsed hours truncated to an integer, e.g. 11 for 11:59:59."""
    return f"(({end} - {start}) div INTERVAL 1 HOUR)"


def micros_between(start: str, end: str) -> str:
    """Return the signed difference in whole microseconds."""
    return f"(({end} - {start}) div INTERVAL '0.000001' SECOND)"


def hours_between(start: str, end: str) -> str:
    """Return the signed difference in fractional hours, with microsecond precision."""
    return f"({micros_between(start, end)} / {MICROS_PER_HOUR}D)"


def to_utc_ntz(instant: str) -> str:
    """Convert ``instant`` to a TIMESTAMP_NTZ in UTC."""
    return f"({EPOCH} + unix_micros({instant}) * INTERVAL '0.000001' SECOND)"
