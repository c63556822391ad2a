"""Exactly-once micro-batch sinks that write to a table store without full table rewrites."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.streaming import StreamingQuery

from staytrail.operators.joins import KeyedTable
from staytrail.sources.store import Transaction, Snapshot, TableStore

# Process all available data, then stop. Pass a trigger such as {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER: Mapping[str, object] = {"availableNow": True}


def start_stream(
    df: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame, Transaction], None],
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch of new or updated rows to ``write_batch``.

    The batch ID is committed atomically with the tables, which makes writes idempotent when Spark replays a batch
    after a failure.
    """
    last_batch_label = f"last_batch_of_{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = store.current()
        if batch_id <= snapshot.labels.get(last_batch_label, -1):
            # The batch is already committed, but must still be evaluated to advance the streaming state.
            batch.write.format("noop").mode("append").save()
            return
        with store.publication(snapshot) as txn:
            write_batch(batch, txn)
            txn.labels[last_batch_label] = batch_id

    return (
        df.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table. Each batch appends only its own rows, and reads return the latest row per key."""

    name: str
    keys: tuple[str, ...]

    def upsert(self, df: DataFrame, txn: Transaction) -> None:
        txn.append(self.name, df.withColumn("version", lit(txn.version)), self._newest)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row per key. The large base folder is already deduplicated, so it is not shuffled."""
        base_df = snapshot.read(self.name, slice(1))
        updates_df = snapshot.read(self.name, slice(1, None))
        if len(snapshot.folders(self.name)) == 1:
            return base_df.drop("version")
        unchanged_df = (
            self._key_set(updates_df)
            .remove(base_df.select("*", self._key()))
            .drop("_key")
        )
        return unchanged_df.union(self._newest(updates_df)).drop("version")

    def look_up(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``keys_df``, which should be stored or materialized."""
        matched_df = self._key_set(keys_df).keep(
            snapshot.read(self.name).select("*", self._key())
        )
        return self._newest(matched_df).drop("_key", "version")

    def _key(self) -> Column:
        # Wrap the join key in a struct for null-safe equality.
        return struct(*self.keys).alias("_key")

    def _key_set(self, df: DataFrame) -> KeyedTable:
        return KeyedTable(df.select(self._key()).distinct(), ["_key"])

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        return df.withColumn("age", row_number).filter(col("age") == 1).drop("age")
