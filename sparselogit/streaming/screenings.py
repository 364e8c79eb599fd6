"""Structured Streaming jobs over screening deliveries and outcome reports.

Pattern: a streaming aggregation keeps the per-record state in Spark's state
store (checkpointed), and a ``foreachBatch`` sink writes each micro-batch's
changed records into its own ``batch=<id>`` folder with overwrite.  A replayed
batch after a restart rewrites the same folder, so nothing is applied twice;
readers take the latest change per key.  Writes are proportional to the
batch, not to the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparselogit.functions.expressions import sigmoid
from sparselogit.operators.dedup import latest_per_key, row_digest
from sparselogit.operators.prepare import all_finite, first_failure
from sparselogit.operators.scoring import coefficient_vector
from sparselogit.plans.screening_data import FEATURE_NAMES, LABEL, current_screenings
from sparselogit.session import scratch_path
from sparselogit.sources.tables import SCHEMAS, SCREENING_FEATURES, read_table

LATE_AFTER_WEEK_DAYS = 30
MICROS_PER_DAY = 86_400 * 1_000_000


def stream_table(spark: SparkSession, folder: str, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files in `folder`, or over its table `name`,
    which may be one file or a folder of part files, with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name or "screenings"])
    if name is not None:
        folder = f"{folder.rstrip('/')}/{name}.parquet*"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class ChangeLog:
    """Per-micro-batch change files; the current table is the latest change per key."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(f"{self.path}/batch={batch_id:09d}")

    def changes(self, spark: SparkSession, schema: str, before: int | None = None) -> DataFrame:
        """All change rows (with ``_batch``), optionally only of earlier batches."""
        try:
            out = spark.read.option("basePath", self.path).parquet(f"{self.path}/batch=*").drop("batch")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return spark.createDataFrame([], schema + ", _batch bigint")
            raise
        return out if before is None else out.filter(F.col("_batch") < before)

    def latest(self, spark: SparkSession, key: str, schema: str) -> DataFrame:
        changes = self.changes(spark, schema)
        top = changes.groupBy(key).agg(F.max("_batch").alias("_top"))
        return changes.join(top, key).filter(F.col("_batch") == F.col("_top")).drop("_batch", "_top")


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update") -> StreamingQuery:
    """Process everything available now, checkpointing progress, and wait."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def _current_rows(deliveries: DataFrame) -> DataFrame:
    """Streaming state per record: the columns that checks and scores read of its
    latest delivery, and digests that tell whether another one shares its time."""
    return latest_per_key(deliveries, "record_id", "received_ts", ["received_ts", *SCREENING_FEATURES, LABEL])


# ---------------------------------------------------------------------------
# Ingest with upsert and quarantine
# ---------------------------------------------------------------------------

def ingest(spark: SparkSession, deliveries: DataFrame, table: str, quarantine: str,
           checkpoint: str) -> DataFrame:
    """Upsert streamed deliveries into one current validated row per record."""
    log, bad = ChangeLog(table), ChangeLog(quarantine)

    def sink(rows: DataFrame, batch_id: int) -> None:
        reason = F.when(F.col("conflict"), F.lit("conflict")).otherwise(first_failure(SCREENING_FEATURES, LABEL))
        out = rows.select("record_id", "received_ts", reason.alias("reason"))
        out = out.select("record_id", "received_ts", F.col("reason").isNull().alias("valid"), "reason")
        log.write(out, batch_id)
        bad.write(out.filter(~F.col("valid")), batch_id)

    run_to_end(_current_rows(deliveries), sink, checkpoint)
    return log.latest(spark, "record_id", "record_id bigint, received_ts timestamp, valid boolean, reason string")


def stream_ingest_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read screenings as a stream and keep one current validated row per record."""
    base = scratch_path(spark, "stream-ingest")
    return ingest(spark, stream_table(spark, data_dir, "screenings"), f"{base}/table",
                  f"{base}/quarantine", f"{base}/checkpoint")


# ---------------------------------------------------------------------------
# Continuous scoring
# ---------------------------------------------------------------------------

def score_stream(spark: SparkSession, deliveries: DataFrame, beta: list[float], table: str,
                 checkpoint: str) -> DataFrame:
    """Score each record's current row as deliveries arrive; a correction
    replaces the record's prediction, a conflict at the latest time removes it."""
    log = ChangeLog(table)
    used = [(c, b) for c, b in zip(SCREENING_FEATURES, beta[1:]) if b != 0.0]

    def sink(rows: DataFrame, batch_id: int) -> None:
        margin = F.lit(float(beta[0]))
        for c, b in used:
            margin = margin + F.col(c).cast("double") * F.lit(float(b))
        m = F.when(all_finite([c for c, _ in used]), margin)
        p = sigmoid(m)
        log.write(rows.select(
            "record_id", "conflict", m.alias("margin"), p.alias("probability"),
            F.when(p > 0.5, F.lit(1)).when(p.isNotNull(), F.lit(-1)).cast("int").alias("prediction")),
            batch_id)

    run_to_end(_current_rows(deliveries), sink, checkpoint)
    latest = log.latest(spark, "record_id", "record_id bigint, conflict boolean, margin double, "
                                            "probability double, prediction int")
    return latest.filter(~F.col("conflict")).drop("conflict")


def stream_score_screenings(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Continuously score screenings with a saved model."""
    beta = coefficient_vector(read_table(spark, data_dir, "model_coefficients"), model_id, FEATURE_NAMES)
    base = scratch_path(spark, "stream-score")
    return score_stream(spark, stream_table(spark, data_dir, "screenings"), beta,
                        f"{base}/predictions", f"{base}/checkpoint")


# ---------------------------------------------------------------------------
# Outcome report upserts
# ---------------------------------------------------------------------------

def outcome_upserts(spark: SparkSession, reports: DataFrame, current: DataFrame, table: str,
                    checkpoint: str) -> DataFrame:
    """Keep the winning report per record (latest reported_ts, then largest
    update_id) in streaming state and merge it into the current labels.  The
    winner does not depend on arrival order, and a replayed batch rewrites its
    own change folder."""
    log = ChangeLog(table)
    state = reports.groupBy("record_id").agg(
        F.max(F.struct("reported_ts", "update_id", F.col("event_10y").alias("e"))).alias("w"))

    def sink(changed: DataFrame, batch_id: int) -> None:
        log.write(changed.select("record_id", F.col("w.update_id").alias("last_update_id"),
                                 F.col("w.e").alias("report_label")), batch_id)

    run_to_end(state, sink, checkpoint)
    wins = log.latest(spark, "record_id", "record_id bigint, last_update_id bigint, report_label int")
    labels = current.select("record_id", F.col(LABEL).alias("base_label"))
    return labels.join(wins, "record_id", "left").select(
        "record_id",
        F.when(F.col("last_update_id").isNotNull(), F.col("report_label"))
        .otherwise(F.col("base_label")).cast("int").alias(LABEL),
        F.col("last_update_id").isNotNull().alias("updated"),
        F.col("last_update_id").cast("bigint"))


def stream_outcome_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream outcome reports into the labels of the current screenings."""
    base = scratch_path(spark, "stream-outcomes")
    current = current_screenings(read_table(spark, data_dir, "screenings"))
    return outcome_upserts(spark, stream_table(spark, data_dir, "outcome_updates"), current,
                           f"{base}/winners", f"{base}/checkpoint")


# ---------------------------------------------------------------------------
# Weekly accuracy monitor
# ---------------------------------------------------------------------------

def week_window(ts: str) -> F.Column:
    """The 7-day event-time window starting Monday 00:00 UTC holding `ts`."""
    return F.window(ts, "7 days", startTime="4 days")


def weekly_accuracy(spark: SparkSession, deliveries: DataFrame, beta: list[float], base: str,
                    late_days: int = LATE_AFTER_WEEK_DAYS) -> DataFrame:
    """Accuracy of a saved model per visit week over streamed labelled rows.

    A row counts once per record: at its first delivery time (identical rows
    once), if every feature is finite and the label is 0/1.  Rows delivered
    more than `late_days` after the end of their visit week are dropped from
    n and counted in n_late.  Each batch logs its records' first deliveries as
    a few narrow columns; the first of all is found when the log is summed up,
    so neither the batches nor the order of the files matter.
    """
    firsts = ChangeLog(f"{base}/firsts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        ok = F.coalesce(all_finite(SCREENING_FEATURES) & F.col(LABEL).isin(0, 1), F.lit(False))
        margin = F.lit(float(beta[0]))
        for c, b in zip(SCREENING_FEATURES, beta[1:]):
            if b != 0.0:
                margin = margin + F.col(c).cast("double") * F.lit(float(b))
        pred = F.when(sigmoid(margin) > 0.5, F.lit(1)).otherwise(F.lit(-1))
        w = week_window("visit_ts")
        late = (F.unix_micros("received_ts") - F.unix_micros(w.end)) > F.lit(late_days * MICROS_PER_DAY)
        # The digest of the whole row tells different rows of one record apart.
        firsts.write(_first_rows(batch.select(
            "record_id", "received_ts", row_digest(batch.columns).alias("digest"), ok.alias("ok"),
            F.to_date(w.start).alias("week_start"), late.alias("late"),
            (pred == (F.col(LABEL) * 2 - 1)).alias("hit"))), batch_id)

    run_to_end(deliveries, sink, f"{base}/checkpoint", output_mode="append")
    logged = firsts.changes(spark, "record_id bigint, received_ts timestamp, digest struct<a: bigint, b: bigint>, "
                                   "ok boolean, week_start date, late boolean, hit boolean")
    return _first_rows(logged.drop("_batch")).filter("ok").groupBy("week_start").agg(
        F.count_if(~F.col("late")).cast("bigint").alias("n"),
        F.count_if(~F.col("late") & F.col("hit")).cast("bigint").alias("n_correct"),
        F.count_if("late").cast("bigint").alias("n_late"))


def _first_rows(rows: DataFrame) -> DataFrame:
    """The distinct rows of each record that were delivered first."""
    first = rows.groupBy("record_id").agg(F.min("received_ts").alias("received_ts"))
    return rows.join(first, ["record_id", "received_ts"]).dropDuplicates(["record_id", "digest"])


def stream_weekly_accuracy(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Monitor model accuracy per visit week as labelled screenings stream in."""
    beta = coefficient_vector(read_table(spark, data_dir, "model_coefficients"), model_id, FEATURE_NAMES)
    return weekly_accuracy(spark, stream_table(spark, data_dir, "screenings"), beta,
                           scratch_path(spark, "stream-weekly"))
