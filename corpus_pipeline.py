"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns. See ``townledger.llm`` and each stage's
operator for how edge-case rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from townledger.llm import queries
from townledger.llm.exact_copies import drop_exact_duplicates
from townledger.llm.language_id import fit_language_model, filter_by_language_score
from townledger.llm.repeats import deduplicate_substrings
from townledger.llm.simhash import drop_near_duplicates
from townledger.storage.scratch import Scratch, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match no language learned from the ``lang`` column."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and texts that differ only in whitespace, keeping the first."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the lowest id in each group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document and drop any documents left empty."""
    return deduplicate_substrings(docs, queries.MIN_REPEAT_BYTES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and assign each chunk a sequence and offset."""
    return queries.packing_layout(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = queries.read_documents(spark, sf_dir)
    with Scratch() as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
            scratch.release(keep_newest=1)
        return materialize(final_stage(spark, docs, sf_dir))
