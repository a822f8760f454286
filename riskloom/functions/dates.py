"""Date arithmetic on TIMESTAMP_NTZ values. Results are independent of the session time zone."""

from datetime import date

MICROS_PER_DAY = 86_400_000_000


def start_of_day(day: date) -> str:
    """Return the start of ``day`` as a timestamp literal that supports Parquet predicate pushdown."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def days_between(start: str, end: str) -> str:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded down: one hour early is -1.

    ``datediff`` counts calendar days and ``timestampdiff`` rounds toward zero, so neither fits.
    """
    micros = f"(({end} - {start}) div INTERVAL 1 MICROSECOND)"
    return f"int(floor({micros} / {MICROS_PER_DAY}))"


def parse_strict_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is malformed or not a valid calendar date."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return f"if({text} RLIKE r'{pattern}', try_cast({text} AS date), NULL)"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def quarter_label(timestamp: str) -> str:
    """Format a timestamp as its calendar quarter, e.g. 2024Q3."""
    return f"concat(year({timestamp}), 'Q', quarter({timestamp}))"
