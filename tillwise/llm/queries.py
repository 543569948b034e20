"""Queries that run each corpus operator on full tables, given a session and an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tillwise.llm.decontamination import flag_contamination
from tillwise.llm.expressions import total_length
from tillwise.llm.license_notices import LICENSE_NAMES
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.line_dedup import remove_repeated_lines
from tillwise.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from tillwise.llm.quality import train_quality
from tillwise.llm.sentence_pieces import PieceModel
from tillwise.llm.substring_dedup import remove_repeated_substrings
from tillwise.llm.toxicity import train_toxicity
from tillwise.sources.tables import read_as_stored

PIECE_MODEL = "piece_bpe_32k.model"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicates of earlier three-line windows removed."""
    return remove_repeated_lines(_texts(spark, data_dir))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and return each document's expected severity and toxicity flag."""
    docs = _texts(spark, data_dir)
    model = train_toxicity(docs, read_as_stored(spark, data_dir, "labels"))
    return model.score(docs).drop("text")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and top score. Base matches are name-only matches."""
    scanned = scan_licenses(_texts(spark, data_dir))
    with_base_matches = scanned.withColumn(
        "base", F.filter("matches", lambda match: match.notice < len(LICENSE_NAMES))
    )
    return with_base_matches.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _listed("base.label").alias("base_labels"),
        _listed("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes and return per-document counts and output digests."""
    deduplicated = remove_repeated_substrings(_texts(spark, data_dir))
    n_removed = total_length(col("removed_spans"))
    return deduplicated.select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and return each document's statistics, content share and verdict."""
    docs = _texts(spark, data_dir)
    assessed = train_quality(docs, read_as_stored(spark, data_dir, "labels")).assess(
        docs
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select(
        "doc_id", *stat_columns, "base_failed", "kept", "content_share"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(_texts(spark, data_dir), similarity)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``benchmark`` items found in each document."""
    benchmark = read_as_stored(spark, data_dir, "benchmark")
    return flag_contamination(_texts(spark, data_dir), benchmark).drop("text")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenised = PieceModel.load(PIECE_MODEL).round_trip(_texts(spark, data_dir))
    return tokenised.select(
        "doc_id", *(column.alias(name) for name, column in token_digests().items())
    )


def token_digests() -> dict[str, Column]:
    """Return columns for the token count and SHA-256 digests of ``token_ids`` and ``decoded``."""
    return {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(
            array_join(col("token_ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": sha2("decoded", 256),
    }


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_as_stored(spark, data_dir, "documents").select("doc_id", "text")


def _listed(labels_col: str) -> Column:
    return concat_ws(",", sort_array(array_distinct(labels_col)))
