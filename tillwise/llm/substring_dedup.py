"""Exact substring deduplication of a corpus using suffix arrays.

The corpus is too large for one suffix array, so it is sharded to co-locate identical substrings.
Each window of ``min_bytes`` is anchored at its minimizer (its substring with the smallest hash),
which identical windows share. Consecutive windows with the same anchor form a passage, and passages
are sharded by anchor hash:

1. Skip passages with a unique anchor. They contain no duplicates, so their bytes are never shuffled.
2. Deduplicate identical passages, keeping the first. Split oversized shards on more of their window
   bytes, down to single windows if necessary, so that no shard exceeds ``SHARD_PASSAGES``.
3. Build each shard's suffix array, where identical windows are adjacent, to find first occurrences.
4. Remove all other windows of the candidate passages (those left by step 1) from their documents.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    nvl,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.arrays import (
    coverage_mask,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    mask_to_spans,
    window_hashes,
)
from tillwise.llm.batches import with_computed_columns, list_lengths, map_slices
from tillwise.llm.documents import DOC_KEY, keyed_texts, join_document_results
from tillwise.llm.expressions import let, merge_spans
from tillwise.llm.suffix_array import suffix_arrays
from tillwise.llm.words import Texts
from tillwise.operators.joins import join_to_aggregate, union_tables
from tillwise.sources.scratch import materialize, working_tables

SHARD_PASSAGES = 16
# Long documents are split into blocks of this many windows to bound the row size.
BLOCK_WINDOWS = 64 * 1024
_SPLIT_FANOUT = 8
_BYTES_AT_ONCE = 64 * 1024
_PASSAGES_AT_ONCE = 3_000

# A passage's windows begin at ``start``. ``lead`` is the anchor's byte offset in the first window.
_PASSAGES = "id long, variant long, start int, windows int, lead int, shard long"
_WINDOW_RUNS = "id long, variant long, start int, windows int"
_SPANS = "id long, variant long, start int, end int"
_BLOCK = [*DOC_KEY, "block"]


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that also occurs earlier.

    Occurrences are ordered by document, as in ``documents.keyed_texts``, and then by start offset.
    Substrings may overlap, never cross documents and are compared byte for byte against the original
    input. Every row is returned, with the merged ``removed_spans`` as byte offsets and the remaining
    ``kept_bytes``. ``text`` is replaced by those bytes, dropping any partially removed character.

    A null text stays null and has empty ``kept_bytes``. Rows with the same id and text are treated
    as one document and get the same result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    # Number of possible anchor positions per window. An anchor spans at least a third of the window.
    places = 2 ** max((2 * min_bytes // 3).bit_length() - 1, 0)
    blocks = _split_into_blocks(docs, min_bytes)
    with working_tables(docs.sparkSession, "substring-dedup") as keep:
        candidates = _find_candidate_passages(blocks, min_bytes, places, keep)
        passages = blocks.join(candidates, _BLOCK).select(
            *DOC_KEY, inline(_passages_with_bytes(min_bytes))
        )
        first_occurrences = keep(
            _find_first_occurrences(
                _bounded_shards(passages, min_bytes, places, keep), min_bytes
            )
        )
        joined = candidates.join(
            _group_by_block(first_occurrences, "originals"), _BLOCK, "left"
        )
        find_duplicate_spans = partial(_repeated_spans, min_bytes)
        spans = map_slices(
            joined, find_duplicate_spans, _SPANS, "suspects", _PASSAGES_AT_ONCE
        )
        sorted_spans = sort_array(collect_list(struct("start", "end")))
        spans_by_doc = materialize(
            spans.groupBy(*DOC_KEY).agg(merge_spans(sorted_spans).alias("spans")),
            "repeats",
        )
    docs_with_spans = join_document_results(
        docs, spans_by_doc, lambda result: {"removed_spans": nvl(result.spans, array())}
    )
    return with_computed_columns(
        docs_with_spans,
        _remove_spans,
        "text string, kept_bytes binary",
        ("text", "removed_spans"),
    )


def _split_into_blocks(docs: DataFrame, width: int) -> DataFrame:
    def to_blocks(data: Column) -> Column:
        def build_block(start: Column) -> Column:
            block_bytes = substring(data, start + 1, BLOCK_WINDOWS + width - 1)
            return struct(start.alias("block"), block_bytes.alias("bytes"))

        last_start = F.length(data) - width
        starts = when(last_start >= 0, sequence(lit(0), last_start, lit(BLOCK_WINDOWS)))
        return transform(starts, build_block)

    return keyed_texts(docs).select(
        *DOC_KEY, inline(let(col("text").cast("binary"), to_blocks))
    )


def _group_by_block(window_runs: DataFrame, output_col: str) -> DataFrame:
    block = (col("start") - col("start") % BLOCK_WINDOWS).alias("block")
    fields = [column for column in window_runs.columns if column not in DOC_KEY]
    return window_runs.groupBy(*DOC_KEY, block).agg(
        collect_set(struct(*fields)).alias(output_col)
    )


def _find_candidate_passages(
    blocks: DataFrame, width: int, places: int, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each block's passages whose anchor occurs more than once in the corpus."""
    with working_tables(blocks.sparkSession, "anchors") as materialize_temp:
        select_anchors = partial(_select_anchors, width, places)
        passages = materialize_temp(
            map_slices(blocks, select_anchors, _PASSAGES, "bytes", _BYTES_AT_ONCE)
        )
        duplicate_anchors = materialize_temp(
            passages.groupBy("shard").count().filter("count > 1").drop("count")
        )
        return keep(
            _group_by_block(
                passages.join(duplicate_anchors, "shard", "left_semi"), "suspects"
            )
        )


def _select_anchors(width: int, places: int, blocks: pa.RecordBatch) -> list:
    texts = Texts.of(blocks["bytes"])
    hashes = window_hashes(texts.codes, width - places + 1)
    # Pack the position into the low 32 bits so that ties go to the leftmost hash.
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    stride = 1
    while stride < places:
        minimizers = np.minimum(minimizers[:-stride], minimizers[stride:])
        stride = 2 * stride
    block_starts = texts.offsets[:-1]
    block_ends = texts.offsets[1:] - width
    is_boundary = np.append(True, minimizers[1:] != minimizers[:-1])
    is_boundary[block_starts] = is_boundary[block_ends] = True
    starts, window_counts = find_runs(is_boundary[1:])
    block_indices = block_starts.searchsorted(starts, "right") - 1
    in_bounds = starts < block_ends[block_indices]
    starts, window_counts, block_indices = (
        starts[in_bounds],
        window_counts[in_bounds],
        block_indices[in_bounds],
    )
    anchors = minimizers[starts].astype(np.uint32)
    return [
        *(blocks[name].take(block_indices) for name in DOC_KEY),
        starts
        - block_starts[block_indices]
        + blocks["block"].to_numpy()[block_indices],
        window_counts,
        anchors - starts,
        hashes[anchors].view(np.int64),
    ]


def _passages_with_bytes(width: int) -> Column:
    def extract_passages(data: Column) -> Column:
        def with_bytes(passage: Column) -> Column:
            offset = passage.start - col("block")
            length = passage.windows + width - 1
            return passage.withField("bytes", substring(data, offset + 1, length))

        return transform("suspects", with_bytes)

    return let(col("bytes"), extract_passages)


def _bounded_shards(
    passages: DataFrame, width: int, places: int, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Keep each passage's first copy, split oversized shards and add the shard size as ``passages``."""
    completed_shards = []
    while True:
        with working_tables(passages.sparkSession, "passages") as materialize_temp:
            # Materialize the passages first to free the disk space used by the text shuffle.
            grouped = materialize_temp(passages).groupBy(
                "shard", "lead", "windows", "bytes"
            )
            first_occurrences = grouped.agg(
                F.min(struct(*DOC_KEY, "start")).alias("first")
            )
            deduplicated = materialize_temp(
                first_occurrences.select("*", "first.*").drop("first")
            )
            shard_sizes = deduplicated.groupBy("shard").agg(
                count("*").alias("passages")
            )
            with_sizes = keep(join_to_aggregate(deduplicated, shard_sizes, ["shard"]))
        is_oversized = (col("passages") > SHARD_PASSAGES) & lit(places > 1)
        completed_shards.append(with_sizes.filter(~is_oversized))
        if not with_sizes.filter(is_oversized).count():
            return union_tables(completed_shards)
        places = max(places // _SPLIT_FANOUT, 1)
        passages = _split_into_bands(with_sizes.filter(is_oversized), width, places)


def _split_into_bands(passages: DataFrame, width: int, places: int) -> DataFrame:
    """Split passages by bucketing their windows' anchor offsets into bands of size ``places``.

    All windows in a band share the bytes around the anchor, which are hashed into the new shard key.
    """
    lead, band = col("lead"), col("band")
    last_lead = lead - col("windows") + 1
    bands = sequence(last_lead - last_lead % places, lead, lit(places))
    band_lead = least(lead, band + places - 1)
    window_count = band_lead - greatest(last_lead, band) + 1
    overlap = substring("bytes", lead - band + 1, width - places + 1)
    return passages.withColumn("band", explode(bands)).select(
        *DOC_KEY,
        (col("start") + lead - band_lead).alias("start"),
        window_count.alias("windows"),
        band_lead.alias("lead"),
        xxhash64("shard", band, overlap).alias("shard"),
        substring("bytes", lead - band_lead + 1, window_count + width - 1).alias(
            "bytes"
        ),
    )


def _find_first_occurrences(passages: DataFrame, width: int) -> DataFrame:
    """Return the runs of windows with no earlier occurrence. Single-passage shards skip the sort."""
    sorted_passages = sort_array(
        collect_list(struct(*DOC_KEY, "start", "bytes"))
    ).alias("members")
    shards = passages.filter("passages > 1").groupBy("shard").agg(sorted_passages)
    # Suffix sorting is vectorised across shards, so it is fastest on batches of similar-sized shards.
    shards_by_size = shards.sortWithinPartitions(size("members"))
    find_first_windows = partial(_first_windows, width)
    first_occurrences = map_slices(
        shards_by_size, find_first_windows, _WINDOW_RUNS, "members", _PASSAGES_AT_ONCE
    )
    return first_occurrences.unionByName(
        passages.filter("passages = 1").select(*first_occurrences.columns)
    )


def _first_windows(width: int, shards: pa.RecordBatch) -> list:
    passages = shards["members"].flatten()
    texts = Texts.of(passages.field("bytes"))
    shard_offsets = texts.offsets[lengths_to_offsets(list_lengths(shards["members"]))]
    suffixes = suffix_arrays(texts.codes, np.diff(shard_offsets))
    is_window_start = coverage_mask(
        texts.offsets[:-1], texts.offsets[1:] - width, len(texts.data)
    )
    window_starts = suffixes[is_window_start[suffixes]]
    window_bytes = sliding_window_view(texts.codes, width)[window_starts]
    group_starts, _ = find_runs((window_bytes[1:] != window_bytes[:-1]).any(axis=1))
    # Passages are in corpus order, so the lowest offset in each group is the first occurrence.
    is_first = np.zeros(len(texts.data), bool)
    is_first[np.minimum.reduceat(window_starts, group_starts)] = True
    starts, ends = mask_to_spans(is_first)
    passage_indices = texts.offsets.searchsorted(starts, "right") - 1
    positions = (
        passages.field("start").to_numpy()[passage_indices]
        + starts
        - texts.offsets[passage_indices]
    )
    return [
        *(passages.field(name).take(passage_indices) for name in DOC_KEY),
        positions,
        ends - starts,
    ]


def _repeated_spans(width: int, blocks: pa.RecordBatch) -> list:
    """Return the byte spans of each block's candidate windows, excluding first occurrences."""
    boundaries, deltas = [], []
    for name, sign in (("suspects", 1), ("originals", -1)):
        runs = blocks[name].flatten()
        starts = (parent_indices(list_lengths(blocks[name])) << 32) + runs.field(
            "start"
        ).to_numpy()
        boundaries += [starts, starts + runs.field("windows").to_numpy()]
        deltas += [np.full(len(starts), sign), np.full(len(starts), -sign)]
    positions, inverse = np.unique(np.concatenate(boundaries), return_inverse=True)
    start_indices, end_indices = mask_to_spans(
        np.bincount(inverse, np.concatenate(deltas)).cumsum() > 0
    )
    block_indices, starts = np.divmod(positions[start_indices], 2**32)
    ends = starts + positions[end_indices] - positions[start_indices] + width - 1
    return [*(blocks[name].take(block_indices) for name in DOC_KEY), starts, ends]


def _remove_spans(texts: pa.Array, removed: pa.Array) -> list[list]:
    cleaned_texts, kept_bytes = [], []
    for data, spans in zip(texts.cast(pa.binary()).to_pylist(), removed.to_pylist()):
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            None,
        ]
        parts = (
            [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
            if data
            else []
        )
        cleaned_texts.append(
            data and "".join(part.decode(errors="ignore") for part in parts)
        )
        kept_bytes.append(b"".join(parts))
    return [cleaned_texts, kept_bytes]
