"""Split CSV files into records, using the same rules regardless of file size.

Spark's text source reads the files once, in blocks, into a table of lines. Most lines are complete
records. Whether a line continues a quoted field depends on all preceding lines, but each line
applies one of four transitions to the quote state: keep, toggle, set or clear. The transitions are
composed within blocks and then across them, so only transitions and multiline records are shuffled.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    last,
    lit,
    ltrim,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from tillwise.functions import csv_text
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.ordering import SLICE, with_running_totals
from tillwise.sources.scratch import checkpoint, materialize

_BLOCK_KEYS = ["file", SLICE]


class CsvRecords(NamedTuple):
    """CSV records with the columns ``file``, ``place`` (an ascending sort key) and ``text``.

    ``headers`` repeats each file's first record. ``cut_off_file`` names a file that ends with an
    unclosed quote, if there is one.
    """

    rows: DataFrame
    headers: DataFrame
    cut_off_file: str | None


def read_records(
    spark: SparkSession,
    path: str,
    materialize_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> CsvRecords:
    """Read records, including headers, from a file, directory or glob using ``csv_text`` rules.

    The intermediate table of lines is materialized with ``materialize_fn`` if provided.
    """
    text = col("value")
    opens_quote, stays_open = (
        csv_text.ends_in_quotes(text, in_quotes) for in_quotes in (False, True)
    )
    raw_lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias(SLICE),
        monotonically_increasing_id().alias("line"),
        text.alias("text"),
        opens_quote.alias("opens"),
        stays_open.alias("stays_open"),
        (ltrim(text, lit(" \t\r")) != "").alias("filled"),
    )
    lines = (
        materialize_fn(raw_lines)
        if materialize_fn
        else materialize(raw_lines, "csv-lines")
    )
    truncated_file = None
    blocks = checkpoint(_index_blocks(lines))
    if not blocks.filter("opens").isEmpty():
        spans = checkpoint(_find_multiline_spans(lines, blocks))
        truncated_file = spans.filter("last IS NULL").agg(F.min("file")).first()[0]
        lines = _merge_multiline_records(
            lines, _explode_spans(spans.filter("last IS NOT NULL"), blocks)
        )
    return CsvRecords(
        _extract_records(lines), _get_header_records(lines, blocks), truncated_file
    )


def _index_blocks(lines: DataFrame) -> DataFrame:
    """Number the blocks within each file and compute their contiguous line ID ranges."""
    line_ranges = lines.groupBy(*_BLOCK_KEYS).agg(
        F.min("line").alias("lowest"),
        F.max("line").alias("highest"),
        F.min(when(col("filled"), col("line"))).alias("first_filled"),
        bool_or("opens").alias("opens"),
    )
    return line_ranges.withColumn("block", row_number().over(_cross_block_window()))


def _extract_records(lines: DataFrame) -> DataFrame:
    # An unquoted carriage return is also a record delimiter.
    split_records = csv_text.records(concat(lit("\n"), "text"))
    records = when(contains("text", lit("\r")), split_records).otherwise(array("text"))
    exploded_df = lines.select(
        *_BLOCK_KEYS, "line", posexplode(records).alias("index", "text")
    )
    non_blank_df = exploded_df.filter(ltrim("text", lit(" \t")) != "")
    return non_blank_df.select(
        "file", struct(SLICE, "line", "index").alias("place"), "text"
    )


def _get_header_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Look up headers by line ID, as a ``min`` involving strings would sort all records."""
    non_blank_blocks = blocks.filter("first_filled IS NOT NULL")
    header_line_ids = non_blank_blocks.groupBy("file").agg(
        min_by("first_filled", SLICE).alias("line")
    )
    records = _extract_records(
        lines.join(
            broadcast_if_small(header_line_ids.select("line")), "line", "left_semi"
        )
    )
    headers = records.groupBy("file").agg(F.min(struct("place", "text")).alias("first"))
    return headers.select("file", "first.*")


def _find_multiline_spans(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Find each multiline record's ``first`` and ``last`` line. ``last`` is null if unclosed."""
    transitions = lines.filter("opens OR NOT stays_open").selectExpr(
        *_BLOCK_KEYS,
        "line",
        "IF(opens = stays_open, opens, NULL) AS forces",
        "opens AND NOT stays_open AS flips",
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line")
    cumulative_df = _accumulate_quote_transitions(transitions, block_window)
    block_transitions = cumulative_df.groupBy(*_BLOCK_KEYS).agg(
        *(max_by(name, "line").alias(name) for name in ("forces", "flips"))
    )
    starts_in_quotes = lag(coalesce("forces", "flips"), 1, False).over(
        _cross_block_window()
    )
    entry_states = _accumulate_quote_transitions(
        block_transitions, _cross_block_window()
    ).select(*_BLOCK_KEYS, starts_in_quotes.alias("entry"))
    state_changes = (
        cumulative_df.join(
            entry_states.join(blocks.select(*_BLOCK_KEYS, "block"), _BLOCK_KEYS),
            _BLOCK_KEYS,
        )
        .withColumn("inside", expr("coalesce(forces, entry != flips)"))
        .withColumn("was_inside", coalesce(lag("inside").over(block_window), "entry"))
        .filter("inside != was_inside")
    )
    paired_changes = with_running_totals(
        checkpoint(state_changes), "line", ["line", "block"], ["file"]
    )
    span_bounds = (
        "line AS first",
        "block AS first_block",
        "next_line AS last",
        "next_block AS last_block",
    )
    return paired_changes.filter("inside").selectExpr("file", *span_bounds)


def _accumulate_quote_transitions(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose each transition with all preceding ones. A non-null ``forces`` overrides ``flips``."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has_odd_flips = (
        count_if(isnull("forces") & col("flips")).over(running_window) % 2 == 1
    )
    base_state = last(col("forces") != col("flips"), ignorenulls=True).over(
        running_window
    )
    return transitions.withColumn("flips", has_odd_flips).withColumn(
        "forces", base_state != col("flips")
    )


def _explode_spans(spans: DataFrame, blocks: DataFrame) -> DataFrame:
    """Explode each span into one row per ``line``, keyed by the span's ``first`` line."""
    span_blocks = spans.withColumn(
        "block", explode(sequence("first_block", "last_block"))
    )
    bounds = (
        "IF(block = first_block, first, lowest), IF(block = last_block, last, highest)"
    )
    joined_df = span_blocks.join(blocks, ["file", "block"])
    return checkpoint(
        joined_df.selectExpr("first", f"explode(sequence({bounds})) AS line")
    )


def _merge_multiline_records(lines: DataFrame, span_lines: DataFrame) -> DataFrame:
    span_line_ids = broadcast_if_small(span_lines.select("line"))
    fragments = sort_array(collect_list(struct(SLICE, "line", "text")))["text"]
    merged_df = (
        lines.join(span_line_ids, "line", "left_semi")
        .join(span_lines, "line")
        .groupBy("file", col("first").alias("line"))
        .agg(F.min(SLICE).alias(SLICE), array_join(fragments, "\n").alias("text"))
    )
    return (
        lines.join(span_line_ids, "line", "left_anti")
        .select(merged_df.columns)
        .union(checkpoint(merged_df))
    )


def _cross_block_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy(SLICE)
