"""Resolve chains of directed edges to their terminal nodes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from filinglake.workspace import materialize, materialize_with_metrics, release


def resolve_chains(
    edges: DataFrame, source_col: str, target_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `chain_end`, the first node with no outgoing edge, and the number of `hops` to it.

    Each node must have at most one outgoing edge per `within` group, and chains never cross
    groups. Both columns are null for a chain that leads into a cycle.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of n edges takes
    about log2(n) iterations. Every iteration resolves at least one chain while acyclic chains
    remain, so an iteration that resolves none means only cycles are left.
    """
    columns = edges.columns
    unresolved_df, metrics = materialize_with_metrics(
        edges.selectExpr(
            "*", f"{target_col} AS _reached", "1L AS _hops", "false AS _ended"
        ),
        ended="count(*)",
        left="count(*)",
    )
    resolved_dfs: list[DataFrame] = []
    intermediate_dfs = [unresolved_df]
    while metrics["ended"] and metrics["left"]:
        pointers = reduce(
            DataFrame.unionByName, resolved_dfs, unresolved_df
        ).selectExpr(
            *within,
            f"{source_col} AS _reached",
            "struct(_reached, _hops, _ended) AS _onward",
        )
        advanced_df = unresolved_df.join(
            pointers, [*within, "_reached"], "left"
        ).selectExpr(
            *columns,
            "coalesce(_onward._reached, _reached) AS _reached",
            "_hops + coalesce(_onward._hops, 0) AS _hops",
            "coalesce(_onward._ended, true) AS _ended",
        )
        advanced_df, metrics = materialize_with_metrics(
            advanced_df, ended="count_if(_ended)", left="count_if(NOT _ended)"
        )
        intermediate_dfs.append(advanced_df)
        resolved_dfs.append(advanced_df.where("_ended"))
        unresolved_df = advanced_df.where("NOT _ended")
    chains = reduce(DataFrame.unionByName, resolved_dfs, unresolved_df).selectExpr(
        *columns,
        "IF(_ended, _reached, NULL) AS chain_end",
        "CAST(IF(_ended, _hops, NULL) AS INT) AS hops",
    )
    chains = materialize(chains)
    release(*intermediate_dfs)
    return chains
