"""Column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def null_safe_key(value: Column | str) -> Column:
    """Encode ``value`` as a non-null string key that distinguishes null from the empty string."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct passes through ``explode``, so it is evaluated once however its fields are used.
    """
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array, using binary search."""

    def advance(acc: Column, exponent: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            acc
        )

    max_exponent = F.ceil(F.log2(F.greatest(F.size(sorted_array), F.lit(1)))).cast(
        "int"
    )
    return F.aggregate(F.sequence(max_exponent, F.lit(0)), F.lit(0), advance)
