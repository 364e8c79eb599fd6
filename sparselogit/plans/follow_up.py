"""Whom each clinic should call: persons at high predicted risk without a known event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparselogit.functions.expressions import dot, sigmoid
from sparselogit.operators.prepare import all_finite
from sparselogit.operators.scoring import coefficient_vector
from sparselogit.plans.screening_data import (
    FEATURE_NAMES, LABEL, MODEL_ONE_SQL, PREPARED_SCREENINGS_SQL, current_screenings, materialize, split_observations,
)
from sparselogit.plans.screening_quality import merge_outcomes
from sparselogit.sources.tables import SCREENING_FEATURES, read_table

# Values that stand for "not measured".
SENTINELS = {"age_years": -1, "systolic_bp": 0, "bmi": 999}


def latest_without_event(records: DataFrame) -> DataFrame:
    """The latest complete record of every person who has no event on any record.

    Complete records have fifteen finite features and no sentinel. Ties in time go to the
    largest record_id. Events and records are reduced in one pass over the persons.
    """
    complete = all_finite(SCREENING_FEATURES)
    for column, value in SENTINELS.items():
        complete = complete & (F.col(column) != value)
    features = F.array(F.lit(1.0), *[F.col(c).cast("double") for c in SCREENING_FEATURES]).alias("features")
    persons = records.groupBy("subject_id").agg(
        F.max(F.coalesce(F.col(LABEL) == 1, F.lit(False))).alias("event"),
        F.max(F.when(complete, F.struct("visit_ts", "record_id", "clinic_id", features))).alias("last"))
    return persons.filter("not event and last is not null").select("subject_id", "last.record_id", "last.clinic_id", "last.features")


def highest_risks(persons: DataFrame, beta: Sequence[float], means: Sequence[float | None], per_clinic: int = 20) -> DataFrame:
    """Each clinic's persons with the highest probability, from position 1, with the main reason.

    Probabilities are compared at 9 decimals; ties go to the smallest subject_id. The main
    reason is the feature that raises the margin most over that of a person with mean
    values. Every task keeps only its own best persons of a clinic before any rows move.
    """
    scored = persons.withColumn("probability", sigmoid(dot(F.col("features"), beta)))
    order = Window.partitionBy("clinic_id").orderBy(F.round("probability", 9).desc(), "subject_id")
    best = scored.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= per_clinic)
    # Adding 0.0 turns -0.0 into 0.0, so that both tie.
    raised = F.array(*[F.lit(float(b)) * (F.col("features")[j] - F.lit(m).cast("double")) + F.lit(0.0)
                       for j, (b, m) in enumerate(zip(beta, means)) if j])
    names = F.array(*[F.lit(n) for n in FEATURE_NAMES[1:]])
    reason = F.get(names, F.array_position(raised, F.array_max(raised)).cast("int") - 1)
    return best.select("clinic_id", "position", "subject_id", "record_id", "probability", reason.alias("main_reason"))


def follow_up_list(spark: SparkSession, data_dir: str, model_id: int = 1, per_clinic: int = 20) -> DataFrame:
    """Each clinic's call list, from the labels as they stand after all outcome reports."""
    current = materialize(spark, current_screenings(read_table(spark, data_dir, "screenings")), "current-screenings")
    labels, _ = merge_outcomes(current, read_table(spark, data_dir, "outcome_updates"))
    records = current.drop(LABEL).join(labels.select("record_id", LABEL), "record_id")
    beta = coefficient_vector(read_table(spark, data_dir, "model_coefficients"), model_id, FEATURE_NAMES)
    train = split_observations(spark, current).filter("split = 'train'")
    means = train.agg(*[F.avg(F.col("features")[j]) for j in range(len(FEATURE_NAMES))]).first()
    clinics = read_table(spark, data_dir, "clinics").select("clinic_id", F.trim("clinic_name").alias("clinic_name"))
    return highest_risks(latest_without_event(records), beta, means, per_clinic).join(clinics, "clinic_id", "left").select(
        "clinic_id", "position", "clinic_name", "subject_id", "record_id", "probability", "main_reason")


_NUMBERED = list(enumerate(SCREENING_FEATURES, 1))

# DuckDB statement of the call list.
FOLLOW_UP_SQL = PREPARED_SCREENINGS_SQL + MODEL_ONE_SQL + f""",
rep AS (SELECT record_id, arg_max(struct_pack(e := event_10y), (reported_ts, update_id)).e AS e
        FROM (SELECT DISTINCT * FROM outcome_updates) GROUP BY record_id),
lab AS (SELECT cur.*, CASE WHEN rep.record_id IS NOT NULL THEN rep.e ELSE cur.event_10y END AS event
        FROM cur LEFT JOIN rep USING (record_id)),
person AS (SELECT * FROM lab WHERE {' AND '.join(f'{c} IS NOT NULL AND isfinite({c}::DOUBLE)' for c in SCREENING_FEATURES)}
           AND age_years <> -1 AND systolic_bp <> 0 AND bmi <> 999
           AND subject_id NOT IN (SELECT subject_id FROM lab WHERE event = 1)
           QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY visit_ts DESC, record_id DESC) = 1),
means AS (SELECT {', '.join(f'avg(features[{j + 1}]) AS m{j}' for j, _ in _NUMBERED)} FROM prepared WHERE split = 'train'),
risk AS (SELECT person.*, 1 / (1 + exp(-(b0 + {' + '.join(f'b{j} * {c}' for j, c in _NUMBERED)}))) AS probability,
                [{', '.join(f'b{j} * ({c} - m{j})' for j, c in _NUMBERED)}] AS raised
         FROM person CROSS JOIN b CROSS JOIN means),
best AS (SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY round(probability, 9) DESC, subject_id) AS position FROM risk)
SELECT clinic_id, position, trim(clinic_name, ' '), subject_id, record_id, probability,
       [{', '.join(f"'{c}'" for c in SCREENING_FEATURES)}][list_position(raised, list_max(raised))]
FROM best LEFT JOIN clinics USING (clinic_id) WHERE position <= 20"""
