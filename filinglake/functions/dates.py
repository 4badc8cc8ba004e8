"""Report date, quarter and load time expressions, all independent of the session time zone."""

_COMPACT_DATE = r"r'\A(?!0000)[0-9]{4}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])\z'"


def parse_compact_date(text: str, strict: bool = False) -> str:
    """Parse an exact yyyyMMdd string. Invalid dates yield null, or an error if `strict` is set.

    Uses arithmetic because pattern-based parsing throws an exception for each invalid value and
    its leniency depends on session settings.
    """
    date_int = f"CAST({text} AS INT)"
    year_month = (
        f"CAST({date_int} DIV 10000 AS INT), CAST({date_int} DIV 100 % 100 AS INT)"
    )
    is_valid = (
        f"IF({text} RLIKE {_COMPACT_DATE},"
        f" {date_int} % 100 <= day(last_day(make_date({year_month}, 1))), false)"
    )
    error_case = f"WHEN {text} IS NOT NULL THEN raise_error(concat('not a yyyyMMdd date: ', {text}))"
    return (
        f"CASE WHEN {is_valid} THEN make_date({year_month}, {date_int} % 100)"
        f" {error_case if strict else ''} END"
    )


def is_quarter_end_text(text: str) -> str:
    """Check whether `text` is a calendar quarter-end date in exact yyyyMMdd format."""
    return rf"{text} RLIKE r'\A(?!0000)[0-9]{{4}}(0331|0630|0930|1231)\z'"


def parse_quarter_end(text: str) -> str:
    """Parse text that passes `is_quarter_end_text`, at half the cost of `parse_compact_date`."""
    date_int = f"try_cast({text} AS INT)"
    cases = [
        f"WHEN {month * 100 + day} THEN make_date(CAST({date_int} DIV 10000 AS INT), {month}, {day})"
        for month, day in ((3, 31), (6, 30), (9, 30), (12, 31))
    ]
    return f"CASE {date_int} % 10000 {' '.join(cases)} END"


def quarter_number(date: str) -> str:
    """Return a quarter index where consecutive quarters differ by one, even across years."""
    return f"(year({date}) * 4 + quarter({date}) - 1)"


def quarter_end(quarter_index: str) -> str:
    """Return the last day of the quarter with the given `quarter_number`."""
    return f"last_day(make_date(CAST(({quarter_index}) DIV 4 AS INT), ({quarter_index}) % 4 * 3 + 3, 1))"


def quarter_label(date: str) -> str:
    """Format the calendar quarter as a label such as 2024-Q1; null for a null date."""
    return (
        f"concat(CAST(year({date}) AS STRING), '-Q', CAST(quarter({date}) AS STRING))"
    )


def to_utc_ntz(timestamp: str) -> str:
    """Convert `timestamp` to a TIMESTAMP_NTZ in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of `timestamp`."""
    return f"CAST({to_utc_ntz(timestamp)} AS DATE)"


def format_batch_id(timestamp: str) -> str:
    """Format a load timestamp as a batch ID: yyyyMMdd_HHmmss in UTC."""
    return f"translate(left(CAST({to_utc_ntz(timestamp)} AS STRING), 19), ' -:', '_')"
