"""Helpers for adding computed columns and reading optional columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_or_null(rows: DataFrame, name: str, data_type: str = "string") -> Column:
    """Return the named column, or a typed null if it is missing so that rules on it never fire."""
    return F.col(name) if name in rows.columns else F.lit(None).cast(data_type)


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer inlines an ordinary column's expression into the filters and lambdas that use
    it, where it would be re-evaluated for every array element. Generator output is exempt from
    this optimization.
    """
    computed_struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select("*", F.inline(F.array(computed_struct)))
