"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns. Every stage accepts empty DataFrames, null ids and null or empty text; see the underlying
operator's docstring for how these are handled.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, col, length, lit, xxhash64

from tillwise.llm.decontamination import flag_contamination
from tillwise.llm.documents import apply_preserving_columns
from tillwise.llm.line_dedup import remove_repeated_lines
from tillwise.llm.near_dedup import drop_near_duplicates
from tillwise.llm.queries import PIECE_MODEL, token_digests
from tillwise.llm.sentence_pieces import PieceModel
from tillwise.llm.toxicity import train_toxicity
from tillwise.operators.joins import union_tables
from tillwise.session import build_session
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.scratch import materialize, working_tables
from tillwise.sources.tables import read_as_stored

INPUT_TABLES = ("documents", "labels", "benchmark")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels. Null and empty texts are kept."""
    train_docs, labels = (
        read_as_stored(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity(train_docs, labels)
    return apply_preserving_columns(
        docs, lambda df: model.score(df).filter("NOT toxic")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and drop documents that become blank as a result.

    Texts that were already null or blank are kept. ``n_chars`` is recomputed if present.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        has_text = col("text").rlike(r"\S")
        return remove_repeated_lines(df).filter(
            (col("n_removed_lines") == 0) | has_text
        )

    deduped_df = apply_preserving_columns(docs, deduplicate_lines)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark = read_as_stored(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: flag_contamination(df, benchmark).filter("NOT contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count and digests.

    ``lossless`` is true if the ids decode to exactly the input text. Null text is treated as empty.
    """
    encoded_df = PieceModel.load(PIECE_MODEL).round_trip(docs)
    lossless = col("decoded") == coalesce("text", lit(""))
    return encoded_df.withColumns({**token_digests(), "lossless": lossless}).drop(
        "text", "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    docs = read_as_stored(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with working_tables(spark, "corpus-stages") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> OutputFolder:
    """Like ``run``, but save each stage's output under its name so an interrupted job can resume.

    Stages already completed in ``output_dir`` are skipped. Raises ``ValueError`` if an input file
    has since been added, removed or rewritten, because the saved outputs would be stale.
    """
    folder = OutputFolder(spark, output_dir)
    fingerprint = _input_fingerprint(spark, sf_dir)
    if (latest_version := folder.latest()) and latest_version.read_note(
        "inputs"
    ) != fingerprint:
        raise ValueError(
            f"{output_dir} was made from other input files; choose a new folder"
        )
    docs = read_as_stored(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        if not folder.is_complete(stage_index):
            with folder.new_version(stage_index) as version:
                version.write(name, stage(spark, docs, sf_dir))
                version.write_note("inputs", fingerprint)
        docs = folder.read(name)
    return folder


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> int | None:
    """Hash the paths, sizes and mtimes of input files with rows, without reading data columns."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hash = xxhash64(*metadata_cols).alias("file")
    hashes_df = union_tables(
        read_as_stored(spark, sf_dir, name).select(file_hash) for name in INPUT_TABLES
    )
    return hashes_df.distinct().agg(bit_xor("file")).first()[0]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Start or resume the pipeline, and print how many documents each stage kept and where."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input", help=f"folder of the Parquet tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument("output", help="folder to publish the stages' tables in")
    args = parser.parse_args(argv)
    folder = publish(spark or build_session(), args.input, args.output)
    for name, _ in STAGES:
        version = folder.latest(having=name)
        print(name, version.read(name).count(), f"{version.path}/{name}", sep="\t")


if __name__ == "__main__":
    main()
