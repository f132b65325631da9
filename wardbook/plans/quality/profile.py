"""Column profiling that counts nulls, NaNs and blank strings separately."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnan, isnull, lit, when
from pyspark.sql.types import DataType

from wardbook.functions.text import is_blank
from wardbook.operators.skew import ensure_min_parallelism
from wardbook.schemas import DOUBLE, STRING


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """Compute row, null, NaN, blank and exact distinct counts for each column, grouped by column ``by``.

    Columns of the same type are unpivoted together, so each column is read once and no value is cast.
    """
    df = ensure_min_parallelism(df)
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    value_counts = reduce(
        DataFrame.unionByName,
        [_value_counts(df, by, data_type) for data_type in data_types],
    )

    def count_rows_where(flag_column: str) -> Column:
        return F.sum(when(col(flag_column), col("count")).otherwise(0))

    return value_counts.groupBy(col("_group").alias(by), "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where("is_null").alias("null_count"),
        count_rows_where("is_nan").alias("nan_count"),
        count_rows_where("is_blank").alias("blank_count"),
        count_if(~col("is_null") & ~col("is_nan")).alias("distinct_count"),
    )


def _value_counts(df: DataFrame, by: str, data_type: DataType) -> DataFrame:
    columns = [field.name for field in df.schema if field.dataType == data_type]
    unpivoted = df.withColumn("_group", col(by)).unpivot(
        "_group", columns, "column_name", "value"
    )
    counts = unpivoted.groupBy("_group", "column_name", "value").count()
    flags = {
        "is_null": isnull("value"),
        "is_nan": isnan("value") if data_type == DOUBLE else lit(False),
        "is_blank": is_blank("value") if data_type == STRING else lit(False),
    }
    return counts.withColumns(flags).drop("value")
