"""Removing runs of lines that occur earlier in the corpus, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.documents import DOC_KEY, keyed_texts, join_document_results
from tillwise.llm.expressions import gaps_between, let, merge_spans, span, total_length
from tillwise.operators.joins import join_to_aggregate


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Cut from ``text`` every line in a window of consecutive lines that also occurs earlier.

    Lines are split at line feeds and compared exactly, through a 128-bit hash of each window.
    Windows overlap and are judged on the input. Earlier means in an earlier document, as
    ``documents.keyed_texts`` orders them, or further up in the same one. Every row is returned,
    with its ``n_lines`` before the cut and ``n_removed_lines``.

    A window of blank lines is never a repeat, and a text with too few lines for a window is left
    as it is. A null text stays null and has no lines; a text that loses all its lines is empty.
    Rows with the same id and text are one document, so each of them gets the same result.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    windows = (
        keyed_texts(docs)
        .select(*DOC_KEY, inline(_line_windows(window)))
        .filter("has_text")
    )
    place = struct(*DOC_KEY, "line")
    # Tasks reduce their own occurrences first, so a window on every page is no hot key here.
    firsts = (
        windows.groupBy("high", "low")
        .agg(F.min(place).alias("first"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    # As a set, a document's spans are bounded by its lines however often its row is repeated.
    covered = sort_array(collect_set(span(col("line"), col("line") + window)))
    cuts = (
        join_to_aggregate(windows, firsts, ["high", "low"])
        .filter(place != col("first"))
        .groupBy(*DOC_KEY)
        .agg(merge_spans(covered).alias("spans"))
    )
    return join_document_results(docs, cuts, _deduplicated_columns)


def _split_lines() -> Column:
    return split("text", "\n")


def _line_windows(width: int) -> Column:
    def of_lines(lines: Column) -> Column:
        def starting_at(line: Column) -> Column:
            members = [lines[line + step] for step in range(width)]
            return struct(
                line.alias("line"),
                xxhash64(*members).alias("high"),
                xxhash64(lit(1), *members).alias("low"),
                exists(array(*members), lambda member: member.rlike(r"\S")).alias(
                    "has_text"
                ),
            )

        last = size(lines) - width
        return when(last >= 0, transform(sequence(lit(0), last), starting_at))

    return let(_split_lines(), of_lines)


def _deduplicated_columns(cut: Column) -> dict[str, Column]:
    def remaining(lines: Column) -> Column:
        gaps = gaps_between(cut["spans"], size(lines))
        kept = flatten(transform(gaps, lambda gap: sequence(gap.start, gap.end - 1)))
        return concat_ws("\n", transform(kept, lambda number: lines[number]))

    return {
        "text": when(cut.isNull(), col("text")).otherwise(
            let(_split_lines(), remaining)
        ),
        "n_lines": coalesce(array_size(_split_lines()), lit(0)).cast("long"),
        "n_removed_lines": coalesce(total_length(cut["spans"]), lit(0)),
    }
