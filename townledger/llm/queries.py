"""Jobs that run each operator on a directory's ``documents`` table with production settings.

The jobs return digests instead of long texts to keep their results small enough to compare.
Jobs that train a model hold out one fold of the documents and flag its rows as ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.llm.corpus import store, resolve_tokenizer_path
from townledger.llm.exact_copies import find_exact_duplicates
from townledger.llm.katz import fit_and_score
from townledger.llm.language_id import fit_language_model
from townledger.llm.licenses import scan_licenses
from townledger.llm.line_rules import apply_rules
from townledger.llm.packing import chunk_documents, pack_chunks
from townledger.llm.quality_ranker import fit_to_labels, quality_features
from townledger.llm.repeats import cut_duplicate_spans
from townledger.llm.sentence_pieces import encode_pieces
from townledger.llm.simhash import find_near_duplicates

MIN_REPEAT_BYTES = 50
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEQUENCE_TOKENS = 4096
END_ID = 2
QUALITY_CUTOFF = 0.3
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in ``fold``, assigning folds deterministically by CRC32 of its id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a digest of the remaining bytes."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return cut_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's token ids with a checksum."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = chunk_documents(docs, path, END_ID, SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions by name, and the full set it names or quotes."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("names").cast("bigint").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("names.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on the ``labels`` table."""
    held_out = in_fold(0, 5)
    features = store(quality_features(read_documents(spark, data_dir)))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    predicted = (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    scores = fit_to_labels(features, labels).score(features, QUALITY_CUTOFF)
    return scores.select("doc_id", held_out, "score", predicted)


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and filter result."""
    return apply_rules(read_documents(spark, data_dir)).drop("clean_text")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz bigram model of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model, scores = fit_and_score(
        docs.filter(~held_out), docs.filter(held_out), order=2
    )
    train_tokens = F.lit(model.unigrams.total).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and count its monolingual spans."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return predictions.select("doc_id", held_out, "lang_pred", "score", n_spans)
