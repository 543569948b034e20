"""Write streams to an output folder with exactly-once semantics.

Spark replays an interrupted batch from its checkpoint with the same rows and batch ID, and an
output folder recognises one committed version per batch ID. No job sets a watermark because data
can arrive arbitrarily late, so state is retained indefinitely on disk in RocksDB.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.joins import union_tables
from tillwise.sources.outputs import OutputFolder, OutputVersion

# State store defaults, applied only where the session has not set a value.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "update",
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that passes each micro-batch and its ID to ``write_batch``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes all
    available data and stops. The checkpoint is stored with the output, so both move together.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output_dir}/_progress")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    conf = stream.sparkSession.conf
    unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
    # A query copies the session config at startup, so the defaults can be unset afterwards.
    try:
        for key in unset_keys:
            conf.set(key, STATE_STORE_CONFIG[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def get_latest_rows(dfs: Sequence[DataFrame], key_columns: Sequence[str]) -> DataFrame:
    """Return one row per key, taken from the last DataFrame that contains that key."""
    values = struct(*(name for name in dfs[-1].columns if name not in key_columns))
    combined_df = union_tables(
        df.withColumn("_edition", lit(i)) for i, df in enumerate(dfs)
    )
    latest_df = combined_df.groupBy(*key_columns).agg(
        max_by(values, "_edition").alias("_values")
    )
    return latest_df.select(*key_columns, "_values.*")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts without a full rewrite per batch.

    Each batch writes only its ``changes``. After ``most_pending`` change sets accumulate, the next
    batch compacts them into a full ``rows`` snapshot, which bounds read amplification.
    """

    folder: OutputFolder
    key: Sequence[str]
    most_pending: int = 16

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Insert or update the given rows. The input must have one row per key."""
        live_versions = self._live_versions()
        with self.folder.new_version(batch_id) as version:
            version.write("changes" if live_versions else "rows", changes_df)
            if len(live_versions) > self.most_pending:
                version.write("rows", self._merge([*live_versions, version]))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        live_versions = self._live_versions()
        if not live_versions:
            raise FileNotFoundError(f"nothing has been stored in {self.folder.path}")
        return self._merge(live_versions)

    def _live_versions(self) -> list[OutputVersion]:
        """Return the latest full snapshot and all later versions, oldest first."""
        live_versions = []
        for version in self.folder.versions():
            live_versions.insert(0, version)
            if version.has("rows"):
                break
        return live_versions

    def _merge(self, versions: Sequence[OutputVersion]) -> DataFrame:
        """Merge changes into the snapshot, which is not shuffled if the changes are small."""
        snapshot_df = versions[0].read("rows")
        if len(versions) == 1:
            return snapshot_df
        changes_df = get_latest_rows(
            [version.read("changes") for version in versions[1:]], self.key
        )
        join_conditions = [
            snapshot_df[name].eqNullSafe(changes_df[name]) for name in self.key
        ]
        return snapshot_df.join(changes_df, join_conditions, "left_anti").unionByName(
            changes_df
        )
