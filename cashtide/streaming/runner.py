"""Run a streaming query that publishes one new version of a folder's tables per micro-batch, exactly once."""

import threading
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cashtide.operators.flows import aggregate_flows
from cashtide.scaling.scratch import scratch_scope
from cashtide.sources.metastore import register_tables
from cashtide.sources.publishing import Draft, TableFolder, Version

# Late rows are never dropped, so state grows with the number of distinct ids and must be stored on disk, not the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
STATE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
AQE_SETTING = "spark.sql.adaptive.enabled"

_start_lock = threading.Lock()


@dataclass(frozen=True)
class LiveTables:
    """A streaming DataFrame and the function that applies each micro-batch to the published tables.

    The checkpoint is stored in the output folder, so restarting with the same folder resumes the query. The batch id
    is published together with the tables, so replaying a micro-batch after a restart is idempotent.
    """

    stream: DataFrame
    update: Callable[[DataFrame, Draft], None]
    output_mode: str = "update"

    def start(
        self, output: str, every: str | None = None, register_as: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted.

        If ``register_as`` is set, the tables are registered in that SQL database after each micro-batch.
        """
        spark = self.stream.sparkSession
        folder = TableFolder(spark, output)
        # Stateful queries disable adaptive query execution (AQE). The jobs inside foreachBatch need it, otherwise
        # small tables would be written as one file per shuffle partition.
        aqe_conf = {AQE_SETTING: spark.conf.get(AQE_SETTING)}

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            version = folder.latest()
            last_batch_id = version.notes.get("batch_id", -1) if version else -1
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint in {output} is behind its tables; start in a new folder"
                )
            if batch_id == last_batch_id:
                # Stateful operators only commit their state once the micro-batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                with _temporary_conf(
                    batch_df.sparkSession, aqe_conf
                ), scratch_scope(), folder.publish() as version:
                    self.update(batch_df, version)
                    version.notes["batch_id"] = batch_id
            if register_as:
                register_tables(version, register_as)

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            publish_batch
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _start_lock, _temporary_conf(spark, _stream_defaults(spark)):
            return writer.option(
                "checkpointLocation", f"{folder.path}/_checkpoint"
            ).start()

    def catch_up(self, output: str) -> Version:
        """Process all available data, stop the query, and return the current version of the tables."""
        self.start(output).awaitTermination()
        return TableFolder(self.stream.sparkSession, output).current()


def add_to_totals(
    draft: Draft,
    table: str,
    changes_df: DataFrame,
    keys: Sequence[str],
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Return ``table``, or the given ``partitions``, with ``changes_df`` added per key; new keys get new rows."""
    if table not in draft.tables:
        return changes_df
    measures = [column for column in changes_df.columns if column not in keys]
    return aggregate_flows(
        draft.read(table, partitions).select(*changes_df.columns).union(changes_df),
        keys,
        measures,
    )


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store settings not set on the session. A query copies them at startup."""
    # Each shuffle partition has its own state store, and Spark never coalesces them. A cluster may still be
    # starting its executors, so outside local mode use at least Spark's default partition count.
    sc = spark.sparkContext
    min_partitions = (
        1
        if sc.master.startswith("local")
        else int(spark.conf.get(STATE_PARTITIONS_SETTING))
    )
    defaults = {
        **STATE_SETTINGS,
        STATE_PARTITIONS_SETTING: str(max(sc.defaultParallelism, min_partitions)),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
