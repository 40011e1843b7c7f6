"""Deduplication and top-N operators that stay efficient on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in ``place``.

    For ``row_number`` limits up to 1,000, Spark applies a window group limit before the shuffle,
    so each task shuffles at most ``n`` rows per key regardless of skew. Null keys compare equal.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, prepending a 1-based rank as ``place``.

    The distributed top-N runs first, so the unpartitioned window processes at most ``n`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def argmax(label: str, value: Column) -> Column:
    """Aggregate to the ``label`` with the highest ``value``, breaking ties by smallest label."""
    return F.min(F.when(value.isNotNull(), F.struct((-value).alias("rank"), label)))[
        label
    ]
