"""Bronze layer: raw records with one column per field, plus ingestion metadata."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.datasets import DATASET_FIELDS
from filinglake.operators.records import records_to_table, add_batch_metadata
from filinglake.sources.responses import Feed

FEED_SOURCE = "fdic_bankfind_api"

# Sort columns that give the arrival order of the rows from `bronze_financials`.
FEED_ORDER = ("ingested_at", "response_id", "element_no")

RAW_DATE_COLUMN = "_repdte_aside"


def bronze_financials(feed: Feed) -> DataFrame:
    """Build bronze filings from a feed that includes fetch timestamps.

    Each row keeps its position in the feed and uses its fetch end time as `ingested_at`.
    """
    df = records_to_table(
        feed.records_of("financials"),
        DATASET_FIELDS["financials"],
        keep=["response_id", "element_no", "fetch_ended_at"],
    ).replace("", None, "repdte")
    return add_batch_metadata(df, FEED_SOURCE, at="fetch_ended_at").drop(
        "fetch_ended_at"
    )


def build_bronze_dataset(
    records: DataFrame, fields: Mapping[str, str], source: str | None = None
) -> DataFrame:
    """Build a bronze table with `fetch_ended_at` as `_ingested_at` and an optional `source` tag."""
    df = records_to_table(records, fields, ["fetch_ended_at AS _ended_at"])
    return add_batch_metadata(df, source, at="_ended_at", prefix="_").drop("_ended_at")


def sanitize_partition_date(df: DataFrame) -> DataFrame:
    """Make `repdte` safe to use as a partition column.

    Values that are invalid in a directory name or would not round-trip move to `RAW_DATE_COLUMN`,
    and their rows share a single fallback partition. `restore_raw_date` reverses this.
    """
    is_unsafe = r"NOT repdte RLIKE r'\A[0-9A-Za-z /:.-]{1,64}\z'"
    return df.withColumns(
        {
            RAW_DATE_COLUMN: F.expr(f"IF({is_unsafe}, repdte, NULL)"),
            "repdte": F.expr(f"IF({is_unsafe}, 'set_aside', repdte)"),
        }
    )


def restore_raw_date(df: DataFrame) -> DataFrame:
    """Restore the raw `repdte` values in a bronze table partitioned by that column."""
    return df.withColumn("repdte", F.coalesce(RAW_DATE_COLUMN, "repdte")).drop(
        RAW_DATE_COLUMN
    )
