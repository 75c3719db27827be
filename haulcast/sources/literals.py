"""Small DataFrames built from literals, which avoids starting a Python worker."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, posexplode, struct

from haulcast.functions.times import timestamp_ntz_literal
from haulcast.sources.schemas import Columns


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


def create_single_row_df(
    spark: SparkSession, columns: Columns, values: Mapping[str, object]
) -> DataFrame:
    """Create a single-row DataFrame, casting `values` to the types in `columns`."""
    return spark.range(1, numPartitions=1).select(
        *(
            _to_literal(values[name]).cast(dtype).alias(name)
            for name, dtype in columns.items()
        )
    )


def create_string_df(
    spark: SparkSession, column_names: Sequence[str], rows: Sequence[Sequence[str]]
) -> DataFrame:
    """Create a DataFrame of strings, with each row's list index in a `position` column."""
    structs = [struct(*map(lit, row)) for row in rows]
    exploded_df = spark.range(1, numPartitions=1).select(posexplode(array(*structs)))
    return exploded_df.select("pos", "col.*").toDF("position", *column_names)


def _to_literal(value: object) -> Column:
    return timestamp_ntz_literal(value) if isinstance(value, datetime) else lit(value)
