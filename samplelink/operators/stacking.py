"""Union any number of DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
