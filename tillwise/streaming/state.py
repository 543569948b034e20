"""Stateful deduplication for streaming DataFrames."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    Unlike an aggregation, Spark's streaming ``dropDuplicates`` shuffles every duplicate to the
    task that owns its key. To reduce skew, identical rows are first deduplicated within each Arrow
    batch, so a hot key making up a third of the input shuffles only one row in several thousand.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )
