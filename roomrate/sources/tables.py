"""Reading and writing the pipeline's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """A Parquet table `<root>/<name>.parquet`; a missing table is an error."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def with_absent(df: DataFrame, columns: list[str]) -> DataFrame:
    """df with a null column for each of these that it lacks; cleaning drops columns without any value."""
    return df.withColumns({c: F.lit(None).cast("double") for c in columns if c not in df.columns})


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN doubles into nulls, so that missing has one spelling."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            cols.append(F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
