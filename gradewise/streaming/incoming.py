"""Structured Streaming jobs over incoming deliveries.

All jobs read a folder of Parquet files as a stream with a declared schema,
keep their progress (and any state) in a checkpoint folder, and write
through sinks that commit each micro-batch exactly once, so a job can be
stopped at any moment and restarted from its checkpoint without losing or
repeating a delivery:

* file sinks (Parquet, CSV) record committed files in ``_spark_metadata``;
  a batch reader of the sink folder sees only committed files;
* ``foreachBatch`` sinks overwrite a result table (complete-mode
  aggregates) or publish a batch under its own name (the upsert), so
  replaying a batch after a failure changes nothing.

The model is loaded once per job and applied as JVM expressions; no Python
runs per row.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradewise.functions.columns import LABEL, utc_hour_start
from gradewise.functions.metrics import metrics_from_confusion
from gradewise.operators.deliveries import with_next
from gradewise.operators.model import score_all
from gradewise.sources.export import csv_write_options
from gradewise.sources.models import load_model
from gradewise.sources.tables import INCOMING_SCHEMA
from gradewise.sources.versions import VersionedTable

SCORED_COLUMNS = ("assay_id", "delivery_no", "arrived_at", LABEL, "prediction")
KEY = ("assay_id", "delivery_no")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disks instead of the JVM heap.

    Call once, before the first streaming query of the session starts; a
    checkpoint keeps the provider it was created with.  :func:`start_dedup`,
    whose state holds every delivery key ever seen, always uses it.
    """
    spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)


def read_incoming_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incoming deliveries as a stream, oldest files first, with a declared schema."""
    reader = spark.readStream.schema(INCOMING_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


# State partitions for aggregations whose state is bounded by design (grade
# pairs, hours times grades): a handful of state stores hold it all.
SMALL_STATE_PARTITIONS = 8


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STARTING = threading.Lock()


def _start(writer, available_now: bool, processing_time: str, path: str | None = None,
           spark: SparkSession | None = None, state_partitions: int | None = None,
           state_store: str | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` and ``state_store`` fix where its state lives.

    A streaming query copies the session's settings when it starts and its
    checkpoint keeps them for life, so they are changed only around ``start``
    and restored at once.  Queries of this module start one at a time, so
    none picks up another's settings.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    wanted = {"spark.sql.shuffle.partitions": state_partitions, STATE_STORE: state_store}
    wanted = {k: str(v) for k, v in wanted.items() if v is not None and spark is not None}
    with _STARTING:
        previous = {k: spark.conf.get(k) for k in wanted}
        try:
            for k, v in wanted.items():
                spark.conf.set(k, v)
            return writer.start(path) if path is not None else writer.start()
        finally:
            for k, v in previous.items():
                spark.conf.set(k, v)


def scored_stream(spark: SparkSession, source_dir: str, model_path: str, keep: Sequence[str] | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every delivery with ``usable`` and the model's prediction (NULL when not usable)."""
    model = load_model(model_path)
    stream = read_incoming_stream(spark, source_dir, max_files_per_trigger)
    return score_all(model, stream, keep=keep)


def start_scoring(spark: SparkSession, source_dir: str, model_path: str, sink_dir: str, checkpoint_dir: str,
                  available_now: bool = False, processing_time: str = "1 minute",
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append ``assay_id, delivery_no, arrived_at, quality, prediction`` for every delivery.

    Nothing is dropped for lateness: no watermark, no state.  The Parquet sink
    is an output table; read it with ``spark.read.parquet(sink_dir)``.
    """
    scored = scored_stream(spark, source_dir, model_path, list(SCORED_COLUMNS[:-1]), max_files_per_trigger)
    writer = (scored.select(*SCORED_COLUMNS).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    return _start(writer, available_now, processing_time, sink_dir)


def start_export(spark: SparkSession, source_dir: str, model_path: str, sink_dir: str, checkpoint_dir: str,
                 available_now: bool = False, processing_time: str = "1 minute",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write usable deliveries with their prediction as header-bearing CSV files.

    Each committed file holds a header line; files of an interrupted batch
    are never listed in the sink's log, so they never count.
    """
    columns = [f.name for f in INCOMING_SCHEMA.fields]
    scored = scored_stream(spark, source_dir, model_path, columns, max_files_per_trigger)
    writer = (scored.where(F.col("usable")).select(*columns, "prediction").writeStream.format("csv")
              .options(**csv_write_options()).outputMode("append").option("checkpointLocation", checkpoint_dir))
    return _start(writer, available_now, processing_time, sink_dir)


def start_dedup(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                available_now: bool = False, processing_time: str = "1 minute",
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass each ``(assay_id, delivery_no)`` downstream once, however late a copy arrives.

    Seen keys live in the checkpointed state store and are never evicted (no
    watermark), so a repeat is caught even after a restart.  The state holds
    one small key per delivery, in RocksDB rather than on the heap.
    """
    stream = read_incoming_stream(spark, source_dir, max_files_per_trigger)
    writer = (stream.dropDuplicates(list(KEY)).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    return _start(writer, available_now, processing_time, sink_dir, spark, state_store=ROCKSDB_PROVIDER)


def start_late_grades(spark: SparkSession, source_dir: str, model_path: str, sink_dir: str, checkpoint_dir: str,
                      available_now: bool = False, processing_time: str = "1 minute",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Collect what is needed to judge each prediction made without a grade by the grade that the next graded delivery brings.

    Calls and grades are appended to ``sink_dir`` as they come, in files that the checkpoint commits; there they wait
    for each other without a time limit, and either may come first.  :func:`read_late_grades` matches them.
    """
    scored = scored_stream(spark, source_dir, model_path, list(SCORED_COLUMNS[:-1]), max_files_per_trigger)
    useful = scored.where((F.col("usable") | F.col(LABEL).isNotNull()) & F.col("assay_id").isNotNull() & F.col("delivery_no").isNotNull())
    writer = useful.select(*SCORED_COLUMNS).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now, processing_time, sink_dir)


def read_late_grades(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row per matched call: ``assay_id, delivery_no, called_at, prediction, quality, graded_at``."""
    rows = spark.read.parquet(sink_dir).dropDuplicates(list(KEY))
    grade = F.when(F.col(LABEL).isNotNull(), F.struct(F.col(LABEL).alias("quality"), F.col("arrived_at").alias("graded_at")))
    matched = with_next(rows.withColumn("grade", grade), "grade", *KEY).where(F.col(LABEL).isNull() & F.col("next_grade").isNotNull())
    return matched.select(*KEY, F.col("arrived_at").alias("called_at"), "prediction", "next_grade.*")


def _overwrite_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def start_running_confusion(spark: SparkSession, source_dir: str, model_path: str, table_path: str,
                            checkpoint_dir: str, available_now: bool = False, processing_time: str = "1 minute",
                            max_files_per_trigger: int | None = None,
                            state_partitions: int | None = SMALL_STATE_PARTITIONS) -> StreamingQuery:
    """Keep confusion counts of labelled, usable deliveries in checkpointed state.

    The state is one row per (grade, prediction) pair; after each batch the
    complete table replaces ``table_path``.  Read metrics with
    :func:`running_metrics`.
    """
    scored = scored_stream(spark, source_dir, model_path, [LABEL], max_files_per_trigger)
    counts = (scored.where(F.col("usable") & F.col(LABEL).isNotNull())
              .groupBy(F.col(LABEL).alias("quality"), F.col("prediction"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_overwrite_table(table_path)))
    return _start(writer, available_now, processing_time, spark=spark, state_partitions=state_partitions)


def running_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    """``n_rows, accuracy, f1`` from the confusion table; NULL metrics while it is empty."""
    m = metrics_from_confusion(spark.read.parquet(table_path))
    return m.select(F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "accuracy", "f1")


def start_hourly_counts(spark: SparkSession, source_dir: str, model_path: str, table_path: str,
                        checkpoint_dir: str, available_now: bool = False, processing_time: str = "1 minute",
                        max_files_per_trigger: int | None = None,
                        state_partitions: int | None = SMALL_STATE_PARTITIONS) -> StreamingQuery:
    """Count usable deliveries per (UTC hour of measurement, predicted grade).

    Late deliveries count in their hour however late they come: there is no
    watermark, and the state (hours times grades) stays small however many
    deliveries arrive.  The complete table replaces ``table_path`` per batch.
    """
    scored = scored_stream(spark, source_dir, model_path, ["measured_at"], max_files_per_trigger)
    counts = (scored.where(F.col("usable"))
              .groupBy(utc_hour_start("measured_at").alias("hour"), F.col("prediction"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_overwrite_table(table_path)))
    return _start(writer, available_now, processing_time, spark=spark, state_partitions=state_partitions)


def latest_table(spark: SparkSession, table_path: str) -> VersionedTable:
    return VersionedTable(spark, table_path, "assay_id", "delivery_no")


# Batches that stay readable behind the last one, for running readers and replays.
KEPT_BATCHES = 20


def start_latest_predictions(spark: SparkSession, source_dir: str, model_path: str, table_path: str,
                             checkpoint_dir: str, merge_every: int = 10, available_now: bool = False,
                             processing_time: str = "1 minute",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one predicted row per assay, upserting each newer delivery.

    Each micro-batch is scored and published as a version of the table (see
    :class:`VersionedTable`), so it writes its own rows only, and readers see
    a batch whole or not at all.  A batch replayed after a failure is found
    by its name and adds nothing.  Small files are merged after every ``merge_every`` batches.
    """
    scored = scored_stream(spark, source_dir, model_path, list(SCORED_COLUMNS[:-1]), max_files_per_trigger)
    rows, table = scored.select(*SCORED_COLUMNS), latest_table(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Batch numbers begin anew with a new checkpoint; query ids do not repeat.
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        table.publish(f"{query_id}:{batch_id}", batch, keep=KEPT_BATCHES)
        if (batch_id + 1) % merge_every == 0:
            table.merge_small()

    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return _start(writer, available_now, processing_time)


def read_latest_predictions(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_table(spark, table_path).read().select(*SCORED_COLUMNS)
