"""Build provenance: row counts and data freshness for each build."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townledger.functions.dates import timestamp_literal
from townledger.operators.frames import constant_rows, union_all
from townledger.storage.snapshots import FetchResult

AS_OF_COLUMN = "snapshot_as_of"


def provenance(fetch_results: Iterable[FetchResult], built_at: datetime) -> DataFrame:
    """Return one row per stored table with its ``row_count`` and, if stale, its as-of timestamp.

    A table is stale if it came from a snapshot, or if its own ``snapshot_as_of`` column marks
    some rows as coming from an earlier fetch. The earliest of those timestamps is reported.
    """
    as_of_dfs = []
    for result in fetch_results:
        snapshot_ts = timestamp_literal(result.snapshot_as_of)
        for name, df in result.tables.items():
            as_of = (
                F.least(AS_OF_COLUMN, snapshot_ts)
                if AS_OF_COLUMN in df.columns
                else snapshot_ts
            )
            as_of_dfs.append(
                df.select(F.lit(name).alias("table_name"), as_of.alias(AS_OF_COLUMN))
            )
    return (
        union_all(as_of_dfs)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            timestamp_literal(built_at).alias("built_at"),
            F.min(AS_OF_COLUMN).isNotNull().alias("from_snapshot"),
            F.min(AS_OF_COLUMN).alias(AS_OF_COLUMN),
        )
    )


def stale_tables(provenance_df: DataFrame) -> DataFrame:
    """Return the provenance rows of stale tables, ordered by table name."""
    return provenance_df.filter("from_snapshot").orderBy("table_name")


def topic_freshness(
    provenance_df: DataFrame, topics: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the source count, row count, stale tables and as-of date per build and topic.

    ``topics`` maps each topic to its tables. A topic that includes every table produces the
    summary for the build-level banner.
    """
    pairs = [(topic, table) for topic, tables in topics.items() for table in tables]
    mapping_df = constant_rows(
        provenance_df.sparkSession, pairs, "topic string, table_name string"
    )
    stale_names = F.sort_array(
        F.collect_set(F.when(F.col("from_snapshot"), F.col("table_name")))
    )
    return (
        provenance_df.join(mapping_df, "table_name")
        .groupBy("built_at", "topic")
        .agg(
            F.count("*").alias("sources"),
            F.sum("row_count").alias("total_rows"),
            F.when(F.array_size(stale_names) > 0, F.array_join(stale_names, ",")).alias(
                "stale_tables"
            ),
            F.min(AS_OF_COLUMN).cast("date").alias("data_as_of"),
        )
    )
