"""Changes in industry structure: new banks, charters, mergers and exits."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.expressions import is_in, aliased_columns, stack_expr
from filinglake.functions.numbers import percent_change
from filinglake.operators.as_of import join_as_of
from filinglake.operators.chains import resolve_chains
from filinglake.operators.latest import keep_earliest
from filinglake.plans.banks import get_daily_states, get_dated_events, get_mergers
from filinglake.plans.panel import get_current_filings
from filinglake.sources.tables import read_table

LIFE_EVENTS = ("ESTABLISHED", "MERGED", "FAILED")


def filings_with_class_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each filing with the bank's name, charter class and state as of the report date.

    Joining current master data would assign later names and charters to historical filings. Values
    come from the bank's latest event on or before the report date, and are null if there is none.
    """
    filings = get_current_filings(read_table(spark, data_dir, "financials"), "asset")
    history = read_table(spark, data_dir, "bank_history")
    daily_states = get_daily_states(history, "instname", "class", "pstalp")
    return join_as_of(filings, daily_states, "cert", "report_date", "event_date")


def bank_entries_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count established, merged and failed banks by state and year, with the running net change.

    Each event type can occur only once per bank, so events are deduplicated to the earliest record.
    The running total starts from zero rather than the existing bank count, so it can be negative.
    """
    events = (
        get_dated_events(read_table(spark, data_dir, "bank_history"))
        .selectExpr(
            "cert", "upper(trim(action)) AS action", "event_date", "event_id", "pstalp"
        )
        .where(is_in("action", LIFE_EVENTS))
    )
    return (
        keep_earliest(events, ["cert", "action"], ["event_date", "event_id"])
        .groupBy("pstalp", *aliased_columns(event_year="year(event_date)"))
        .agg(
            *aliased_columns(
                **{
                    event.lower(): f"count_if(action = '{event}')"
                    for event in LIFE_EVENTS
                }
            )
        )
        .selectExpr("*", "established - merged - failed AS net_change")
        .selectExpr(
            "*",
            "sum(net_change) OVER (PARTITION BY pstalp ORDER BY event_year) AS running_net",
        )
    )


def merger_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merged bank's final successor, or null if its merger chain contains a cycle.

    An acquirer may itself have been acquired, so each chain is traversed to its end regardless of
    the number of `hops`.
    """
    chains = resolve_chains(
        get_mergers(read_table(spark, data_dir, "bank_history")), "cert", "acq_cert"
    )
    return chains.withColumnRenamed("chain_end", "successor_cert")


def merger_adjusted_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's annual asset growth, including that year's acquisitions in the baseline.

    Acquisitions inflate unadjusted growth, so each bank's prior year-end assets are attributed to
    its final successor after the current year's mergers. Assets are left unattributed if the merger
    chain contains a cycle. Only year-end filings with positive assets are included.
    """
    year_end_filings = read_table(spark, data_dir, "financials").where(
        "repdte LIKE '%1231'"
    )
    filings = get_current_filings(year_end_filings, "asset").where("asset > 0")
    mergers = get_mergers(read_table(spark, data_dir, "bank_history")).selectExpr(
        "cert", "acq_cert", "year(merged_on) AS year"
    )
    successors = resolve_chains(mergers, "cert", "acq_cert", within=["year"])
    # Each filing yields two rows: the bank's result for that year, and a contribution to the next
    # year's baseline for the bank or its successor.
    keys_by_role = {
        "result": ("cert", "year - 1"),
        "base": ("IF(acq_cert IS NULL, cert, chain_end)", "year"),
    }
    return (
        filings.selectExpr("cert", "year(report_date) + 1 AS year", "asset")
        .join(successors, ["cert", "year"], "left")
        .selectExpr(stack_expr(keys_by_role, ("role", "cert", "year")), "asset")
        .groupBy("cert", *aliased_columns(report_date="make_date(year, 12, 31)"))
        .agg(
            *aliased_columns(
                asset="max(IF(role = 'result', asset, NULL))",
                banks_combined="count_if(role = 'base')",
                base_assets="sum(IF(role = 'base', asset, NULL))",
            )
        )
        .where("asset IS NOT NULL AND banks_combined > 0")
        .selectExpr("*", f"{percent_change('asset', 'base_assets')} AS adjusted_growth")
    )
