"""From raw screening deliveries to prepared observations.

Steps: keep the current row per record (latest delivery; differing rows at
the latest time drop the record), drop rows that cannot be trained on, pack
the constant and the fifteen features into a vector, encode the outcome as
-1/+1 and split 80/20 with the seeded hash split.  The valid observations are
written once to the shared checkpoint folder, so every later pass (split
histogram, training iterations, scoring) reads a compact columnar table and
no lineage back to the raw deliveries has to be replayed after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparselogit.operators.dedup import latest_per_key
from sparselogit.operators.prepare import REJECTION_REASONS, first_failure, hash_split
from sparselogit.session import scratch_path
from sparselogit.sources.tables import SCREENING_FEATURES, read_table
from sparselogit.sources.versions import publish

# Feature names of the prepared vector: the constant first, then table order.
FEATURE_NAMES = ["constant"] + SCREENING_FEATURES
LABEL = "event_10y"
# What later steps read of a record's current row.
CURRENT_COLUMNS = ["subject_id", "clinic_id", "visit_ts", "received_ts", *SCREENING_FEATURES, LABEL]
# Columns that prepared observations keep for grouping.
GROUPING = ("clinic_id", "subject_id")


def current_screenings(screenings: DataFrame) -> DataFrame:
    """One row per record_id from its latest delivery, records whose latest
    deliveries differ removed.  Exact repeats count once.  Free text takes part
    in the comparison of deliveries but is not carried along."""
    latest = latest_per_key(screenings, "record_id", "received_ts", CURRENT_COLUMNS)
    return latest.filter(~F.col("conflict")).drop("conflict", "n_rows")


def valid_observations(current: DataFrame, label_col: str = LABEL,
                       keep: Sequence[str] = GROUPING) -> DataFrame:
    """Prepared rows (no split yet): row_id, features, label and the columns to
    keep, by default the record's clinic_id and subject_id for grouping."""
    ok = first_failure(SCREENING_FEATURES, label_col).isNull()
    return current.filter(ok).select(
        F.col("record_id").alias("row_id"),
        F.array(F.lit(1.0), *[F.col(c).cast("double") for c in SCREENING_FEATURES]).alias("features"),
        (F.col(label_col) * 2 - 1).cast("int").alias("label"),
        *keep)


def count_rejected(current: DataFrame, counts: Observation, label_col: str = LABEL) -> DataFrame:
    """`current` unchanged; the job that reads it also counts the rows that cannot
    be trained on, by their first reason, in `counts`."""
    judged = current.withColumn("rejected", first_failure(SCREENING_FEATURES, label_col))
    return judged.observe(counts, *[F.count_if(F.col("rejected") == r).alias(r) for r in REJECTION_REASONS]).drop("rejected")


def materialize(spark: SparkSession, df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write `df` as Parquet and read it back: as the new version of the table at `target`,
    or else to a folder of its own under the shared checkpoint folder."""
    if target:
        return publish(df, target)
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare_observations(spark: SparkSession, screenings: DataFrame,
                         label_col: str = LABEL, keep: Sequence[str] = GROUPING) -> DataFrame:
    """Prepared observations with `split` ('train'/'test'), written once."""
    return split_observations(spark, current_screenings(screenings), label_col, keep)


def split_observations(spark: SparkSession, current: DataFrame, label_col: str = LABEL,
                       keep: Sequence[str] = GROUPING) -> DataFrame:
    """Prepared observations with `split` from current rows, written once."""
    stored = materialize(spark, valid_observations(current, label_col, keep), "prepared-screenings")
    return hash_split(stored, "row_id", 0.2, 42)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_observations(spark, read_table(spark, data_dir, "screenings"))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).filter(F.col("split") == "train")


def flat_rows(obs: DataFrame) -> DataFrame:
    """One flat row per observation: row_id, constant, the features, label."""
    return obs.select("row_id", *[F.col("features").getItem(j).alias(n)
                                  for j, n in enumerate(FEATURE_NAMES)], "label")


def assemble_flat(flat: DataFrame) -> DataFrame:
    """Back from flat columns to (row_id, features, label), by column name."""
    return flat.select(F.col("row_id").cast("bigint"),
                       F.array(*[F.col(n).cast("double") for n in FEATURE_NAMES]).alias("features"),
                       F.col("label").cast("int"))


def write_training_part(obs: DataFrame, out_dir: str) -> str:
    """Write the training part feature-major, the label as the last feature_id; returns its path."""
    from sparselogit.operators.reshape import to_feature_major

    path = f"{out_dir.rstrip('/')}/train_feature_major"
    to_feature_major(obs.filter(F.col("split") == "train")).write.mode("overwrite").parquet(path)
    return path


def write_test_part(obs: DataFrame, out_dir: str) -> str:
    """Write the test part as flat rows; returns its path."""
    path = f"{out_dir.rstrip('/')}/test"
    flat_rows(obs.filter(F.col("split") == "test")).write.mode("overwrite").parquet(path)
    return path


def _finite_sql(c: str) -> str:
    return f"{c} IS NOT NULL AND isfinite({c}::DOUBLE)"


# DuckDB statement of the prepared observations, as a WITH clause ending in
# `prepared`; the Spark preparation is tested against it.
PREPARED_SCREENINGS_SQL = f"""
WITH dist AS (SELECT DISTINCT * FROM screenings),
lat AS (SELECT *, max(received_ts) OVER (PARTITION BY record_id) AS mx FROM dist),
top AS (SELECT *, count(*) OVER (PARTITION BY record_id) AS c FROM lat WHERE received_ts = mx),
cur AS (SELECT * EXCLUDE (mx, c) FROM top WHERE c = 1),
ok AS (SELECT * FROM cur WHERE {' AND '.join(_finite_sql(c) for c in SCREENING_FEATURES)}
       AND event_10y IN (0, 1)),
h AS (SELECT *, ('0x' || substr(md5('42:' || record_id), 1, 8))::BIGINT AS hh FROM ok),
r AS (SELECT *, row_number() OVER (ORDER BY hh, record_id) AS rn, count(*) OVER () AS n FROM h),
prepared AS (
  SELECT record_id AS row_id,
         [1.0::DOUBLE, {', '.join(f'{c}::DOUBLE' for c in SCREENING_FEATURES)}] AS features,
         (2 * event_10y - 1)::INTEGER AS label,
         CASE WHEN rn <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split,
         clinic_id, subject_id
  FROM r)
"""

# DuckDB: coefficients of saved model 1 in feature order, as a one-row `b` table
# (b0 the intercept), appended to PREPARED_SCREENINGS_SQL.
MODEL_ONE_SQL = """,
mc AS (SELECT feature, any_value(coefficient) AS c FROM model_coefficients
       WHERE model_id = 1 GROUP BY feature),
b AS (SELECT """ + ", ".join(
    f"coalesce(max(c) FILTER (WHERE feature = '{n}'), 0)::DOUBLE AS b{j}"
    for j, n in enumerate(FEATURE_NAMES)) + """ FROM mc),
scored AS (
  SELECT p.*, (""" + " + ".join(f"b{j} * p.features[{j + 1}]" for j in range(len(FEATURE_NAMES))) + """) AS margin
  FROM prepared p CROSS JOIN b),
scored_p AS (
  SELECT *, 1 / (1 + exp(-margin)) AS probability,
         CASE WHEN 1 / (1 + exp(-margin)) > 0.5 THEN 1 ELSE -1 END AS prediction
  FROM scored)
"""
