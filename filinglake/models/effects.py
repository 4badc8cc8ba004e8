"""Decompose net interest margins into bank and quarter fixed effects.

Unlike simple means, quarter effects that are fitted jointly with bank effects are not biased by
banks entering and leaving the panel. Given the quarter effects, a bank's effect is its mean
residual. Substituting that leaves one least-squares equation per quarter. The system is solved with
matrix-free conjugate gradients: each iteration is one pass over the banks, and only a few values
per quarter are collected to the driver.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.dates import quarter_end
from filinglake.functions.expressions import aliased_columns
from filinglake.plans.panel import get_current_filings
from filinglake.sources.tables import read_table
from filinglake.workspace import materialize_with_metrics

# The fit converges once no quarter's mean residual exceeds this fraction of the margins' magnitude.
# This is well above floating-point error, so it is always reached.
TOLERANCE = 1e-12


def margin_bank_quarter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each margin with its least-squares fit: a bank effect plus a quarter effect.

    A margin far from its `expected_nim` is unusual for that bank after controlling for the quarter.
    """
    banks, quarter_range = materialize_with_metrics(
        get_current_filings(
            read_table(spark, data_dir, "financials"), "quarter_no", "nim"
        )
        .where("nim IS NOT NULL")
        .groupBy("cert")
        # At most one filing per quarter, so the list size is bounded by the number of quarters.
        .agg(
            *aliased_columns(
                filings="sort_array(collect_list(struct(quarter_no, nim)))"
            )
        ),
        first="coalesce(min(array_min(filings.quarter_no)), 0)",
        last="coalesce(max(array_max(filings.quarter_no)), 0)",
    )
    effects_json = json.dumps(_solve_quarter_effects(banks, **quarter_range).tolist())
    quarter_effect = f"from_json('{effects_json}', 'array<double>')[filing.quarter_no - {quarter_range['first']}]"
    residual_sum = f"aggregate(filings, 0D, (total, filing) -> total + filing.nim - {quarter_effect})"
    return (
        banks.selectExpr("*", f"{residual_sum} / size(filings) AS bank_effect")
        .selectExpr("cert", "bank_effect", "explode(filings) AS filing")
        .selectExpr(
            "cert",
            f"{quarter_end('filing.quarter_no')} AS report_date",
            "filing.nim",
            f"bank_effect + {quarter_effect} AS expected_nim",
        )
    )


def _solve_quarter_effects(banks: DataFrame, first: int, last: int) -> np.ndarray:
    """Solve for the fixed effect of every quarter from `first` to `last`.

    Effects are identified only up to a constant per connected component of quarters. Any solution
    gives the same fitted values.
    """
    n_quarters = last - first + 1

    def sum_by_quarter(
        terms_fn: Callable[..., list[np.ndarray]], n_terms: int
    ) -> np.ndarray:
        """Sum each of the `n_terms` per-filing terms from `terms_fn` by quarter."""

        def sum_partition(batches):
            sums = np.zeros((n_terms, n_quarters))
            for filings in (batch["filings"] for batch in batches):
                bank_idx = filings.value_parent_indices().to_numpy()
                quarter, nim = (
                    column.to_numpy() for column in filings.flatten().flatten()
                )
                quarter_idx, weight = (
                    quarter - first,
                    1 / np.bincount(bank_idx)[bank_idx],
                )

                def demean(values, bank_idx=bank_idx, weight=weight):
                    return values - np.bincount(bank_idx, values)[bank_idx] * weight

                terms = terms_fn(
                    bank_idx=bank_idx,
                    quarter_idx=quarter_idx,
                    nim=nim,
                    weight=weight,
                    demean=demean,
                )
                sums += [np.bincount(quarter_idx, term, n_quarters) for term in terms]
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "part": sums[sums != 0]}
            )

        partial_sums = banks.select("filings").mapInArrow(
            sum_partition, "cell bigint, part double"
        )
        cell, total = partial_sums.groupBy("cell").sum("part").toArrow().columns
        return np.bincount(
            cell.to_numpy(), total.to_numpy(), n_terms * n_quarters
        ).reshape(n_terms, n_quarters)

    def build_system_terms(bank_idx, quarter_idx, nim, weight, demean):
        is_consecutive = (bank_idx == np.roll(bank_idx, 1)) & (
            quarter_idx == np.roll(quarter_idx, 1) + 1
        )
        return [
            demean(nim),
            1 - weight,
            -weight * is_consecutive,
            np.abs(nim) * (weight < 1),
        ]

    def matvec(vector: np.ndarray) -> np.ndarray:
        return sum_by_quarter(
            lambda quarter_idx, demean, **_: [demean(vector[quarter_idx])], 1
        )[0]

    residual, diagonal, off_diagonal, magnitude = sum_by_quarter(build_system_terms, 4)
    scale = np.maximum(diagonal, 0.5)
    effects = np.zeros(n_quarters)
    threshold = TOLERANCE * (magnitude / scale).max()
    direction, rho = np.zeros(n_quarters), 1.0
    while np.abs(residual / scale).max() > threshold:
        preconditioned = _solve_tridiagonal(scale * (1 + 1e-8), off_diagonal, residual)
        rho, previous_rho = residual @ preconditioned, rho
        direction = preconditioned + rho / previous_rho * direction
        product = matvec(direction)
        if (curvature := direction @ product) <= 0:
            break
        effects += rho / curvature * direction
        residual = residual - rho / curvature * product
    return effects


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a symmetric tridiagonal system; `off_diagonal[q]` couples quarter q with q - 1.

    As a preconditioner, this keeps the iteration count low even when short-lived banks link the
    quarters in a long chain.
    """
    pivots, solution = diagonal.copy(), rhs.copy()
    for row in range(1, len(pivots)):
        factor = off_diagonal[row] / pivots[row - 1]
        pivots[row] -= factor * off_diagonal[row]
        solution[row] -= factor * solution[row - 1]
    for row in reversed(range(1, len(pivots))):
        solution[row - 1] -= off_diagonal[row] * solution[row] / pivots[row]
    return solution / pivots
