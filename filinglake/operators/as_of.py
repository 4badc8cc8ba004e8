"""Point-in-time joins."""

from pyspark.sql import DataFrame

from filinglake.functions.expressions import quote_columns


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    join_key: str,
    row_date_col: str,
    event_date_col: str,
) -> DataFrame:
    """Left join each row to the latest event for its key on or before the row's date.

    Each side must have at most one row per key and date, which bounds the window partition size.
    Uses a union and forward fill, which takes one shuffle and avoids generating row-event pairs.
    """
    event_cols = [name for name in events.columns if name != join_key]
    valid_events = events.where(
        f"{join_key} IS NOT NULL AND {event_date_col} IS NOT NULL"
    )
    timeline = df.selectExpr(
        join_key, f"{row_date_col} AS _day", "struct(*) AS _row"
    ).unionByName(
        valid_events.selectExpr(
            join_key,
            f"{event_date_col} AS _day",
            f"struct({quote_columns(event_cols)}) AS _event",
        ),
        allowMissingColumns=True,
    )
    latest_event = (
        f"last(_event, true) OVER (PARTITION BY {join_key} ORDER BY _day, _row IS NOT NULL"
        " ROWS UNBOUNDED PRECEDING)"
    )
    matched_df = timeline.selectExpr("_row", f"{latest_event} AS _event").where(
        "_row IS NOT NULL"
    )
    return matched_df.selectExpr("_row.*", "_event.*")
