"""Helpers that nest input columns in a struct to avoid name collisions with an operator's temporary columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add the temporary columns alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unwrap_rows(wrapped_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the `row` struct and append the result columns, which replace any fields of the same name."""
    passthrough_names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    columns = {name: F.col("row")[name] for name in passthrough_names} | result_columns
    return wrapped_df.select(*(column.alias(name) for name, column in columns.items()))


def computed_once(column: Column) -> Column:
    """Wrap `column` in a generator so that it is evaluated only once.

    In a plain projection, the optimizer would inline the expression into every filter that references it.
    """
    return F.explode(F.array(column))
