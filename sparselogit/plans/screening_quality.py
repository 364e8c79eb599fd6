"""Data-quality, cleaning and label-maintenance jobs over raw screenings.

Deliveries repeat, get corrected and arrive late; outcome reports arrive long
after the visit.  These jobs profile the raw table, reduce it to one current
row per record, set aside rows training cannot use and keep labels current.
Grouping by record uses hash aggregation with map-side partial aggregation,
so a record, clinic or person holding a large share of rows never reaches a
single task whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparselogit.functions.expressions import sigmoid
from sparselogit.operators import prepare as P
from sparselogit.operators.dedup import row_digest
from sparselogit.operators.reshape import to_feature_major
from sparselogit.operators.scoring import coefficient_vector
from sparselogit.plans.screening_data import (
    FEATURE_NAMES, LABEL, PREPARED_SCREENINGS_SQL, count_rejected, current_screenings, flat_rows, materialize,
    prepared, split_observations, write_test_part, write_training_part,
)
from sparselogit.session import scratch_path
from sparselogit.sources.tables import SCREENING_FEATURES, SCREENINGS_SCHEMA, read_table

MICROS_PER_DAY = 86_400 * 1_000_000


def _screenings(spark, data_dir):
    return read_table(spark, data_dir, "screenings")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN and infinite counts of every screenings column, in one pass."""
    df = _screenings(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"null_{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.sum(F.isnan(c).cast("long")).alias(f"nan_{f.name}"))
            aggs.append(F.sum((F.abs(c) == float("inf")).cast("long")).alias(f"inf_{f.name}"))
    wide = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        is_float = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.coalesce(F.col(f"null_{f.name}"), F.lit(0)).cast("bigint").alias("n_null"),
            (F.coalesce(F.col(f"nan_{f.name}"), F.lit(0)) if is_float else F.lit(0)).cast("bigint").alias("n_nan"),
            (F.coalesce(F.col(f"inf_{f.name}"), F.lit(0)) if is_float else F.lit(0)).cast("bigint").alias("n_infinite")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def deduplicate_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record: latest delivery time, raw and distinct row counts,
    conflict flag, and the latest label and bmi (NULL on conflict).  The
    deduplicated table is written and read back."""
    df = _screenings(spark, data_dir)
    version = row_digest([c for c in df.columns if c != "record_id"])
    versions = df.groupBy("record_id", "received_ts", version.alias("version")).agg(
        F.count(F.lit(1)).alias("n"), F.first(LABEL).alias(LABEL), F.first("bmi").alias("bmi"))
    agg = versions.groupBy("record_id").agg(
        F.max(F.struct("received_ts", "version", LABEL, "bmi")).alias("hi"),
        F.min(F.struct((-F.unix_micros("received_ts")).alias("t"), "version")).alias("lo"),
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    conflict = F.col("hi.version") != F.col("lo.version")
    out = agg.select("record_id", "hi.received_ts", "n_rows", "n_versions", conflict.alias("conflict"),
                     *[F.when(~conflict, F.col(f"hi.{c}")).alias(c) for c in (LABEL, "bmi")])
    return materialize(spark, out, "deduplicated-screenings")


def quarantine_invalid_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows training cannot use, each with its first failing reason.

    The quarantine table and the number of its rows per reason are each written
    to their own folder."""
    df = _screenings(spark, data_dir)
    bad = df.select("record_id", "received_ts",
                    P.first_failure(SCREENING_FEATURES, LABEL).alias("reason")).filter(
        F.col("reason").isNotNull())
    stored = materialize(spark, bad, "quarantined-screenings")
    materialize(spark, quarantine_counts(stored), "quarantined-per-reason")
    return stored


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def late_arrival_report(spark: SparkSession, data_dir: str, late_days: int = 60) -> DataFrame:
    """Per clinic and visit year: distinct rows, rows delivered more than 60
    days after the visit, and the longest delay in whole days."""
    df = _screenings(spark, data_dir).dropDuplicates()
    delay = F.unix_micros("received_ts") - F.unix_micros("visit_ts")
    return df.groupBy("clinic_id", F.year("visit_ts").alias("visit_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum((delay > F.lit(late_days * MICROS_PER_DAY)).cast("long")).cast("bigint").alias("n_late"),
        F.floor(F.max(delay) / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_delay_days"))


def drop_missing_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with every feature and the label present (not NULL, not NaN)."""
    df = _screenings(spark, data_dir)
    return P.drop_missing(df, SCREENING_FEATURES + [LABEL]).select("record_id", "received_ts", LABEL)


def add_intercept_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with a leading constant column of ones."""
    # All columns take part in the check that the new name is free.
    return P.add_intercept(_screenings(spark, data_dir)).select("constant", "record_id", "received_ts", "age_years")


def encode_labels_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome labels mapped to -1/+1 when the column holds a zero."""
    df = _screenings(spark, data_dir).select("record_id", "received_ts", LABEL)
    return P.encode_labels(df, LABEL, "label")


def assemble_screening_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constant and 15 features of every raw row as one ordered vector."""
    df = _screenings(spark, data_dir)
    out = P.assemble_features(df, "record_id", SCREENING_FEATURES, LABEL)
    return out.withColumnRenamed("row_id", "record_id")


def prepare_screening_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled observations with an intercept, -1/+1 labels and the
    seeded 80/20 split; both parts are written (training part feature-major), and
    so is the number of records left out for each reason."""
    rejected = Observation("rejected records")
    obs = split_observations(spark, count_rejected(current_screenings(_screenings(spark, data_dir)), rejected))
    out_dir = scratch_path(spark, "prepared-parts")
    write_training_part(obs, out_dir)
    write_test_part(obs, out_dir)
    materialize(spark, spark.createDataFrame(sorted(rejected.get.items()), "reason string, n bigint"),
                "rejected-screenings")
    return obs.select("row_id", "features", "label", "split")


def to_feature_major_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training observations as (feature_id, row_id, value), label last."""
    obs = prepared(spark, data_dir).filter(F.col("split") == "train")
    return to_feature_major(obs)


def csv_roundtrip_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat test rows as CSV with a header (overwriting) and read them
    back by column name."""
    from sparselogit.sources.csv import csv_scan, csv_sink

    test = flat_rows(prepared(spark, data_dir).filter(F.col("split") == "test"))
    path = scratch_path(spark, "test-rows-csv")
    csv_sink(test, path)
    csv_sink(test, path)
    types = {"row_id": "bigint", **{n: "double" for n in FEATURE_NAMES}, "label": "int"}
    back = csv_scan(spark, path, infer=False)
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def score_new_screenings(spark: SparkSession, data_dir: str, model_id: int = 1, target: str | None = None) -> DataFrame:
    """Score the current row of every record with a saved model and write the
    predictions keyed by record_id.  With a `target` path, a rerun replaces them there."""
    beta = coefficient_vector(read_table(spark, data_dir, "model_coefficients"), model_id, FEATURE_NAMES)
    cur = current_screenings(_screenings(spark, data_dir))
    scored = score_rows(cur, beta)
    return materialize(spark, scored, "screening-predictions", target)


def score_rows(rows: DataFrame, beta: list[float]) -> DataFrame:
    """record_id, margin, probability, prediction from raw feature columns;
    all three NULL when a feature with a non-zero coefficient is not finite."""
    used = [(c, b) for c, b in zip(SCREENING_FEATURES, beta[1:]) if b != 0.0]
    margin = F.lit(float(beta[0]))
    ok = F.lit(True)
    for c, b in used:
        margin = margin + F.col(c).cast("double") * F.lit(float(b))
        ok = ok & P.all_finite([c])
    m = F.when(ok, margin)
    p = sigmoid(m)
    return rows.select("record_id", m.alias("margin"), p.alias("probability"),
                       F.when(p > 0.5, F.lit(1)).when(p.isNotNull(), F.lit(-1)).cast("int").alias("prediction"))


# ---------------------------------------------------------------------------
# Outcome reports
# ---------------------------------------------------------------------------

def winning_reports(updates: DataFrame) -> DataFrame:
    """Per record, the report with the latest reported_ts (ties: largest update_id)."""
    best = updates.groupBy("record_id").agg(
        F.max(F.struct("reported_ts", "update_id", F.col("event_10y").alias("e"))).alias("w"))
    return best.select("record_id", F.col("w.update_id").alias("last_update_id"),
                       F.col("w.e").alias("report_label"))


def merge_outcomes(current: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labels, unknown reports).  Upsert the winning report into each record's
    label; a withdrawn (NULL) report clears it.  Reports for unknown records
    are set aside.  A pure function of its inputs, so rerunning is idempotent.
    """
    labels = current.select("record_id", F.col(LABEL).alias("base_label"))
    wins = winning_reports(updates.dropDuplicates())
    merged = labels.join(wins, "record_id", "left").select(
        "record_id",
        F.when(F.col("last_update_id").isNotNull(), F.col("report_label"))
        .otherwise(F.col("base_label")).cast("int").alias(LABEL),
        F.col("last_update_id").isNotNull().alias("updated"),
        F.col("last_update_id").cast("bigint"))
    unknown = updates.join(labels.select("record_id"), "record_id", "left_anti")
    return merged, unknown


def apply_outcome_updates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each record's label after its latest outcome report; the merged table is
    written keyed by record_id and unknown-record reports are written apart.  With a
    `target` folder, a rerun replaces both there (`labels` and `unknown_reports`)."""
    labels = materialize(spark, current_screenings(_screenings(spark, data_dir)).select("record_id", LABEL), "current-labels")
    merged, unknown = merge_outcomes(labels, read_table(spark, data_dir, "outcome_updates"))
    materialize(spark, unknown, "unknown-outcome-reports", target and f"{target}/unknown_reports")
    return materialize(spark, merged, "merged-outcomes", target and f"{target}/labels")


# Cut-off of the reproducible label snapshot.
LABELS_CUTOFF = dt.datetime(2022, 1, 1, 0, 0, 0)


def labels_as_of(spark: SparkSession, data_dir: str, cutoff: dt.datetime = LABELS_CUTOFF) -> DataFrame:
    """Labels as known at the cut-off: deliveries and reports up to that time only."""
    ts = F.lit(cutoff).cast("timestamp")
    scr = _screenings(spark, data_dir).filter(F.col("received_ts") <= ts)
    upd = read_table(spark, data_dir, "outcome_updates").filter(F.col("reported_ts") <= ts)
    merged, _ = merge_outcomes(current_screenings(scr), upd)
    return merged.select("record_id", LABEL)


def screenings_with_updated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's current row with the merged outcome label."""
    cur = materialize(spark, current_screenings(_screenings(spark, data_dir)), "current-screenings")
    merged, _ = merge_outcomes(cur, read_table(spark, data_dir, "outcome_updates"))
    return cur.drop(LABEL).join(merged.select("record_id", LABEL), "record_id")


# ---------------------------------------------------------------------------
# DuckDB statements of the results of the jobs above (tests compare with them)
# ---------------------------------------------------------------------------

_FEATS = ", ".join(SCREENING_FEATURES)
_MISSING_ANY = " OR ".join(f"{c} IS NULL OR isnan({c}::DOUBLE)" for c in SCREENING_FEATURES + [LABEL])
_INF_ANY = " OR ".join(f"isinf({c}::DOUBLE)" for c in SCREENING_FEATURES)

PREPARED_DATASET_SQL = PREPARED_SCREENINGS_SQL + "SELECT row_id, features, label, split FROM prepared"

DROP_MISSING_SQL = f"SELECT record_id, received_ts, event_10y FROM screenings WHERE NOT ({_MISSING_ANY})"

ADD_INTERCEPT_SQL = "SELECT 1 AS constant, record_id, received_ts, age_years FROM screenings"

ENCODED_LABELS_SQL = """
SELECT record_id, received_ts, event_10y,
       CASE WHEN (SELECT bool_or(event_10y = 0) FROM screenings) THEN 2 * event_10y - 1
            ELSE event_10y END AS label
FROM screenings"""

ASSEMBLED_FEATURES_SQL = ("SELECT record_id, [1.0::DOUBLE, "
                          + ", ".join(f"{c}::DOUBLE" for c in SCREENING_FEATURES)
                          + "] AS features, event_10y AS label FROM screenings")

QUARANTINED_ROWS_SQL = f"""
SELECT record_id, received_ts,
       CASE WHEN {_MISSING_ANY} THEN 'missing'
            WHEN {_INF_ANY} THEN 'non_finite'
            ELSE 'bad_label' END AS reason
FROM screenings
WHERE ({_MISSING_ANY}) OR ({_INF_ANY}) OR event_10y NOT IN (0, 1)"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM screenings),
x AS (SELECT clinic_id, year(visit_ts) AS visit_year,
             epoch_us(received_ts) - epoch_us(visit_ts) AS delay FROM d)
SELECT clinic_id, visit_year, count(*) AS n_rows,
       count(*) FILTER (WHERE delay > 60::BIGINT * 86400 * 1000000) AS n_late,
       floor(max(delay) / (86400::BIGINT * 1000000))::BIGINT AS max_delay_days
FROM x GROUP BY clinic_id, visit_year"""

DEDUPLICATED_SCREENINGS_SQL = """
WITH lat AS (SELECT *, max(received_ts) OVER (PARTITION BY record_id) AS mx FROM screenings),
v AS (SELECT record_id, count(DISTINCT s) AS n_versions, count(*) AS n_rows
      FROM (SELECT record_id, screenings AS s FROM screenings) GROUP BY record_id),
t AS (SELECT record_id, any_value(received_ts) AS received_ts,
             count(DISTINCT lat) AS k, any_value(event_10y) AS event_10y, any_value(bmi) AS bmi
      FROM (SELECT lat.record_id, lat.received_ts, lat.event_10y, lat.bmi,
                   struct_pack(subject_id, clinic_id, visit_ts, received_ts, age_years, sex_male, education,
                               smoker, cigs_per_day, on_bp_meds, had_stroke, hypertensive, diabetic,
                               total_chol, systolic_bp, diastolic_bp, bmi, resting_hr, glucose, event_10y,
                               source_file, comment) AS lat
            FROM lat WHERE received_ts = mx) GROUP BY record_id)
SELECT t.record_id, t.received_ts, v.n_rows, v.n_versions, t.k > 1 AS conflict,
       CASE WHEN t.k = 1 THEN t.event_10y END AS event_10y,
       CASE WHEN t.k = 1 THEN t.bmi END AS bmi
FROM t JOIN v USING (record_id)"""

_CURRENT_SQL = """
WITH dist AS (SELECT DISTINCT * FROM screenings{where_s}),
lat AS (SELECT *, max(received_ts) OVER (PARTITION BY record_id) AS mx FROM dist),
top AS (SELECT *, count(*) OVER (PARTITION BY record_id) AS c FROM lat WHERE received_ts = mx),
cur AS (SELECT record_id, event_10y FROM top WHERE c = 1),
rep AS (SELECT record_id, arg_max(struct_pack(e := event_10y), (reported_ts, update_id)).e AS e,
               max((reported_ts, update_id)) AS k
        FROM (SELECT DISTINCT * FROM outcome_updates{where_u}) GROUP BY record_id)
"""

MERGED_OUTCOMES_SQL = _CURRENT_SQL.format(where_s="", where_u="") + """
SELECT cur.record_id,
       CASE WHEN rep.record_id IS NOT NULL THEN rep.e ELSE cur.event_10y END AS event_10y,
       rep.record_id IS NOT NULL AS updated, rep.k[2] AS last_update_id
FROM cur LEFT JOIN rep USING (record_id)"""

LABELS_AS_OF_SQL = _CURRENT_SQL.format(
    where_s=" WHERE received_ts <= TIMESTAMP '2022-01-01 00:00:00'",
    where_u=" WHERE reported_ts <= TIMESTAMP '2022-01-01 00:00:00'") + """
SELECT cur.record_id,
       CASE WHEN rep.record_id IS NOT NULL THEN rep.e ELSE cur.event_10y END AS event_10y
FROM cur LEFT JOIN rep USING (record_id)"""

FEATURE_MAJOR_TRAINING_SQL = PREPARED_SCREENINGS_SQL + """
SELECT (u.i - 1)::INTEGER AS feature_id, row_id, u.v AS value
FROM (SELECT row_id, unnest(list_concat(features, [label::DOUBLE])) AS v,
             unnest(range(1, 18)) AS i FROM prepared WHERE split = 'train') u"""

MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}', count(*), count(*) - count({f.name}), " + (
        f"count(*) FILTER (WHERE isnan({f.name})), count(*) FILTER (WHERE isinf({f.name}))" if f.dataType == T.DoubleType() else "0, 0")
    + " FROM screenings" for f in SCREENINGS_SCHEMA.fields)

FLAT_TEST_ROWS_SQL = PREPARED_SCREENINGS_SQL + "SELECT row_id, " + ", ".join(
    f"features[{j}]" for j in range(1, len(FEATURE_NAMES) + 1)) + ", label FROM prepared WHERE split = 'test'"
