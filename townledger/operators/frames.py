"""Small building blocks for composing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class TableProvider(Protocol):
    """Protocol for looking up a DataFrame by table name."""

    def __getitem__(self, name: str) -> DataFrame: ...


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literal rows with a known size that needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Spark analyses every intermediate union, so a balanced tree is much faster than a chain.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def union_with_labels(
    dfs: Mapping[str, DataFrame], label_col: str, *columns: str
) -> DataFrame:
    """Union ``columns`` from all DataFrames, adding each DataFrame's key as ``label_col``."""
    return union_all(
        df.select(F.lit(key).alias(label_col), *columns) for key, df in dfs.items()
    )


def row_counts(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return each table's name as ``label_col`` and its ``row_count``, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zeros = constant_rows(
        spark, [(name, 0) for name in tables], f"{label_col} string, n int"
    )
    ones = union_with_labels(tables, label_col).withColumn("n", F.lit(1))
    return (
        union_all([zeros, ones]).groupBy(label_col).agg(F.sum("n").alias("row_count"))
    )


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression into a filter once per reference. Producing
    the columns with a single-row generator prevents this, since Spark does not push a filter
    below the generator whose output it references.
    """
    if len(columns) == 1:
        return df.select("*", F.explode(F.array(*columns.values())).alias(*columns))
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def explode_breakdowns(df: DataFrame, **labels: Column) -> DataFrame:
    """Explode each row into one row per non-null label, adding ``breakdown`` and ``label``.

    Grouping by the two columns then computes several breakdowns in one scan and one shuffle.
    """
    breakdowns = [
        F.struct(F.lit(name).alias("breakdown"), label.cast("string").alias("label"))
        for name, label in labels.items()
    ]
    return df.select("*", F.inline(F.array(*breakdowns))).where(
        F.col("label").isNotNull()
    )


def select_breakdown(
    df: DataFrame, breakdown: str, label_col: str, data_type: str = "string"
) -> DataFrame:
    """Filter to one ``breakdown``, cast ``label`` to ``data_type`` and rename it ``label_col``."""
    filtered_df = df.where(F.col("breakdown") == breakdown).drop("breakdown")
    typed_df = filtered_df.withColumn("label", F.col("label").try_cast(data_type))
    return typed_df.withColumnRenamed("label", label_col)
