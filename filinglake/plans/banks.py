"""Bank reference data: master data, failures, structure events and mergers."""

from pyspark.sql import DataFrame

from filinglake.functions.dates import parse_compact_date
from filinglake.functions.expressions import aliased_columns
from filinglake.operators.latest import keep_latest

SNAPSHOT_ORDER = ("loaded_at", "record_seq")


def get_latest_institutions(institutions: DataFrame, *columns: str) -> DataFrame:
    """Return each bank's `columns` from the latest snapshot that contains it."""
    valid_df = institutions.where("cert IS NOT NULL").selectExpr(
        "cert", *SNAPSHOT_ORDER, *columns
    )
    return keep_latest(valid_df, ["cert"], SNAPSHOT_ORDER).selectExpr("cert", *columns)


def get_failure_dates(failures: DataFrame) -> DataFrame:
    """Return each bank's earliest `fail_date`, or null if no failure notice has a valid date."""
    return failures.groupBy("cert").agg(
        *aliased_columns(fail_date=f"min({parse_compact_date('faildate')})")
    )


def get_dated_events(history: DataFrame) -> DataFrame:
    """Return structure events with a non-null `cert` and a valid `event_date`."""
    events = history.selectExpr("*", f"{parse_compact_date('procdate')} AS event_date")
    return events.where("cert IS NOT NULL AND event_date IS NOT NULL")


def get_daily_states(history: DataFrame, *columns: str) -> DataFrame:
    """Return `event_id` and `columns` from the last event for each bank and event date."""
    events = get_dated_events(history).selectExpr(
        "cert", "event_id", "event_date", *columns
    )
    return keep_latest(events, ["cert", "event_date"], ["event_id"])


def get_mergers(history: DataFrame) -> DataFrame:
    """Return each merged bank's acquirer (`acq_cert`) and `merged_on` date.

    Later events are treated as corrections and supersede earlier ones.
    """
    mergers = get_dated_events(history).where("acq_cert <> cert")
    mergers = mergers.selectExpr(
        "cert", "acq_cert", "event_date AS merged_on", "event_id"
    )
    return keep_latest(mergers, ["cert"], ["merged_on", "event_id"]).drop("event_id")
