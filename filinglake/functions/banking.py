"""Bank metrics and size bands. Amounts are in thousands of dollars and ratios in percent."""

from collections.abc import Sequence

from filinglake.functions.expressions import literal
from filinglake.functions.numbers import safe_divide

# Peer groups in ascending size order, and the total asset thresholds between them.
PEER_GROUP_LABELS = (
    "Community (<$100M)",
    "Mid-Size ($100M-$1B)",
    "Regional ($1B-$10B)",
    "Large ($10B-$100B)",
    "Mega (>$100B)",
)
PEER_GROUP_BOUNDS = (100_000, 1_000_000, 10_000_000, 100_000_000)


def annualize(year_to_date: str, date: str) -> str:
    """Annualize a year-to-date amount based on the quarter of `date`."""
    return f"(({year_to_date}) * (4D / quarter({date})))"


def net_interest_income(income: str, expense: str) -> str:
    """Return interest income minus interest expense."""
    return f"(({income}) - ({expense}))"


def net_interest_margin(income: str, expense: str, assets: str, date: str) -> str:
    """Return annualized net interest income as a percentage of assets; null unless assets > 0."""
    ytd_margin = f"{net_interest_income(income, expense)} / ({assets}) * 100"
    return f"IF({assets} > 0, {annualize(ytd_margin, date)}, NULL)"


def funding_cost(expense: str, deposits: str, date: str) -> str:
    """Return annualized interest expense as a percentage of deposits."""
    return annualize(f"{safe_divide(expense, deposits)} * 100", date)


def equity_to_assets(roa: str, roe: str) -> str:
    """Derive equity as a percentage of assets from ROA / ROE, since filings do not report it."""
    return f"({safe_divide(roa, roe)} * 100)"


def band_label(
    value: str,
    bounds: Sequence[float],
    labels: Sequence[str | int],
    if_null: str | int | None = None,
) -> str:
    """Return the label of the first bound greater than `value`, or the last label if none is.

    Nulls fall through to the last label unless `if_null` is set.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("bands need one more label than bounds")
    cases = [
        f"WHEN {value} < {literal(bound)} THEN {literal(label)}"
        for bound, label in zip(bounds, labels)
    ]
    if if_null is not None:
        cases.append(f"WHEN ({value}) IS NULL THEN {literal(if_null)}")
    return f"CASE {' '.join(cases)} ELSE {literal(labels[-1])} END"


def band_index(value: str, bounds: Sequence[float], if_null: int | None = None) -> str:
    """Return the 1-based index of the band containing `value`. See `band_label`."""
    return band_label(value, bounds, range(1, len(bounds) + 2), if_null)


def peer_group(assets: str, if_null: str | None = None) -> str:
    """Return the peer group label for a bank's total assets."""
    return band_label(assets, PEER_GROUP_BOUNDS, PEER_GROUP_LABELS, if_null)


def peer_group_sort(assets: str, if_null: int | None = None) -> str:
    """Return the peer group sort key, from 1 (smallest) to 5."""
    return band_index(assets, PEER_GROUP_BOUNDS, if_null)
