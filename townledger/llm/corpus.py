"""Shared helpers for filtering, joining and sharding document DataFrames at scale."""

import os
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.session import configured
from townledger.storage.scratch import materialize

# With one or two numeric columns, this many rows take at most about 100 MB as a hash table.
BROADCAST_ROWS = 2_000_000

# These options do not affect results. By default a batch holds thousands of texts, copied several
# times in the JVM and in Python, and shuffle files are only removed on garbage collection.
LOW_MEMORY_OPTIONS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_MAX_HOT_KEYS = 100_000
_MIN_ROWS_PER_SALT = 500


def select_texts(docs: DataFrame, *others: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null valid UTF-8, and ``others``, dropping null ids."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("bigint"), text.alias("text"), *others
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull())


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose id is in the materialized DataFrame ``ids`` (semi join)."""
    return _filter_by_id_bitmap(docs, ids, "semi")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose id is not in the materialized DataFrame ``ids`` (anti join)."""
    return _filter_by_id_bitmap(docs, ids, "anti")


def filter_kept_documents(
    docs: DataFrame, keep_flags: DataFrame, key: Callable[[Column], Column]
) -> DataFrame:
    """Return the documents flagged as ``kept``, deduplicated by id and key.

    Rows with a unique id are filtered by id alone. Only rows with duplicate ids are shuffled, to
    distinguish them by key. If the key also matches, the row whose JSON sorts first is kept.

    Args:
        keep_flags: ``doc_id``, ``key`` and ``kept`` for each row of ``docs``.
        key: Computes that key from the text column returned by ``select_texts``.
    """
    affected_ids = materialize(
        keep_flags.groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    unaffected_docs = without(docs, affected_ids)
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    deduplicated = (
        select_texts(only(docs, duplicate_ids), F.struct("*").alias("row"))
        .select("doc_id", key(F.col("text")).alias("key"), "row")
        .groupBy("doc_id", "key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .join(
            only(keep_flags, duplicate_ids).filter("kept").distinct(),
            ["doc_id", "key"],
            "semi",
        )
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _filter_by_id_bitmap(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join against a sparse bitmap of ``ids``. No text is shuffled if the bitmap is broadcast.

    Each bitmap row covers 64 consecutive ids, so any subset of 128 million consecutive ids fits
    within the broadcast limit.
    """
    bits = F.bit_or(F.expr("shiftleft(1L, int(doc_id & 63))")).alias("bits")
    bitmap = materialize(ids.groupBy(F.shiftright("doc_id", 6).alias("word")).agg(bits))
    doc_id = docs["doc_id"].cast("bigint")
    word_matches = F.shiftright(doc_id, 6) == bitmap["word"]
    is_bit_set = F.bit_get(bitmap["bits"], doc_id.bitwiseAND(63).cast("int")) == 1
    return drop_null_ids(docs).join(
        broadcast_if_small(bitmap), word_matches & is_bit_set, how
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough; otherwise joins shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, size: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` to ``groups``, salting hot keys in proportion to their size to avoid skew.

    Args:
        groups: A materialized DataFrame with one row per ``key`` and its row count in ``size``.
        salt_by: The column of ``df`` hashed to derive the salt. It must vary within a group.
    """
    total_rows = groups.agg(F.sum(size)).first()[0] or 0
    # Fewer than _MAX_HOT_KEYS groups can exceed this threshold, which bounds the broadcast size.
    rows_per_salt = max(_MIN_ROWS_PER_SALT, total_rows // _MAX_HOT_KEYS + 1)
    num_salts = F.ceil(F.col(size) / rows_per_salt)
    hot_keys = groups.filter(num_salts > 1).select(key, num_salts.alias("salts"))
    salted = df.join(F.broadcast(hot_keys), key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.coalesce("salts", F.lit(1)))
    )
    replicated = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
    )
    return salted.join(replicated, [key, "salt"], "left").drop("salt", "salts")


def assign_shards(
    df: DataFrame, name: str, keys: Sequence[str], weight: Column, shard_size: int
) -> tuple[DataFrame, int]:
    """Add a shard id column called ``name``, and return the DataFrame and the number of shards.

    Rows are hash-partitioned by ``keys`` into shards with a total weight of about ``shard_size``.
    Rows of a hot key that exceeds this weight are spread across all shards instead, and are
    materialized so that task retries see the same assignment.
    """
    hashed = df.withColumn(name, F.xxhash64(*keys))
    weights = hashed.groupBy(name).agg(
        F.sum(weight).alias("weight"), F.count("*").alias("rows")
    )
    hot_key = F.when(
        (F.col("weight") > shard_size) & (F.col("rows") > 1), F.col(name)
    ).alias(name)
    weights = store(weights.groupBy(hot_key).agg(F.sum("weight").alias("weight")))
    total, num_hot_keys = weights.agg(F.sum("weight"), F.count(name)).first()
    if num_hot_keys:
        # Fewer than BROADCAST_ROWS keys can exceed this fraction of the total weight.
        hot_keys = F.broadcast(
            weights.filter(F.col("weight") > total // BROADCAST_ROWS).select(name)
        )
        is_hot = hashed[name] == hot_keys[name]
        salt = F.xxhash64(F.monotonically_increasing_id())
        salted = store(hashed.join(hot_keys, is_hot, "semi").withColumn(name, salt))
        hashed = hashed.join(hot_keys, is_hot, "anti").union(salted)
    num_shards = count_shards(total, shard_size)
    return hashed.withColumn(name, F.pmod(name, F.lit(num_shards))), num_shards


def count_shards(total: int | None, shard_size: int) -> int:
    """Return the number of shards of ``shard_size`` needed to hold ``total``, at least one."""
    return max(1, -(-(total or 0) // shard_size))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def low_memory_config(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that temporarily applies ``LOW_MEMORY_OPTIONS``."""
    return configured(spark, LOW_MEMORY_OPTIONS)


def store(df: DataFrame) -> DataFrame:
    """Materialize rows derived from full texts to a shared scratch table in low-memory mode."""
    with low_memory_config(df.sparkSession):
        return materialize(df)


def broadcast_factory[Value](
    spark: SparkSession, make: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast the factory ``make`` and return a getter that caches its result per worker."""
    broadcast_var = spark.sparkContext.broadcast({"make": cloudpickle.dumps(make)})

    def get_or_create() -> Value:
        cache = broadcast_var.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["make"])()
        return cache["value"]

    return get_or_create


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
