"""Union multiple DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from filinglake.functions.expressions import literal


def union_with_labels(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same columns, prepending the source table's name as `label_col`."""
    labelled_dfs = [
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
