"""How the screening model would have done each year, knowing only the past."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparselogit.functions.expressions import softplus
from sparselogit.operators.dedup import row_digest
from sparselogit.operators.training import Layout, fit_many
from sparselogit.plans.screening_data import CURRENT_COLUMNS, FEATURE_NAMES, LABEL, materialize, valid_observations
from sparselogit.sources.tables import SCREENING_FEATURES, read_table


def record_versions(screenings: DataFrame) -> DataFrame:
    """Each record's state after every delivery time: its columns, `conflict` when
    differing rows arrived together, and `until`, when the next state replaced
    it (NULL for the state that still holds)."""
    digest = row_digest(screenings.columns)
    states = screenings.withColumn("_d", digest).groupBy("record_id", "received_ts").agg(
        (F.min("_d") != F.max("_d")).alias("conflict"),
        F.max(F.struct(*[F.col(c) for c in CURRENT_COLUMNS if c != "received_ts"])).alias("c"))
    following = F.lead("received_ts").over(Window.partitionBy("record_id").orderBy("received_ts"))
    return states.select("record_id", "received_ts", "c.*", "conflict", following.alias("until"))


def utc_year(ts: Column) -> Column:
    """Calendar year in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.year(F.date_add(F.lit("1970-01-01").cast("date"), days))


def yearly_backtest(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """Per year: the loss and the correct classes on that year's visits of a model
    trained on what was known on 1 January.

    A record's state trains the models of all years that began while it held
    and after its visit.  Each state is stored once with the list of these
    years, and all years train in the same passes."""
    versions = record_versions(read_table(spark, data_dir, "screenings")).filter(~F.col("conflict"))
    usable = valid_observations(versions, LABEL, keep=["visit_ts", "received_ts", "until"])
    stored = materialize(spark, usable.select(
        "features", "label", utc_year(F.col("visit_ts")).alias("visit_year"),
        utc_year(F.col("received_ts")).alias("known_year"), utc_year(F.col("until")).alias("until_year"),
        F.col("until").isNull().alias("current")), "backtest-states")
    tested = stored.filter("current")
    years = [r["visit_year"] for r in tested.select("visit_year").distinct().collect()]
    if not years:
        return spark.createDataFrame([], RESULT)
    first = F.greatest("visit_year", "known_year") + 1
    last = F.coalesce("until_year", F.lit(max(years)))
    known = F.filter(F.array(*[F.lit(y) for y in sorted(years)]), lambda y: (y >= first) & (y <= last))
    fitted = fit_many(stored.select(known.alias("model_keys"), "label", "features"), Layout(len(FEATURE_NAMES)), penalty)
    if not fitted:
        return spark.createDataFrame([], RESULT)
    models = spark.createDataFrame([(int(y), int(r.n_rows), np.asarray(r.beta).tolist()) for y, r in fitted.items()],
                                   "year int, n_train bigint, beta array<double>")
    margin = F.aggregate(F.zip_with("features", "beta", lambda x, b: x * b), F.lit(0.0), lambda a, t: a + t)
    scored = tested.join(models, F.col("visit_year") == F.col("year")).select(
        "year", "n_train", "label", margin.alias("m"))
    return scored.groupBy("year", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(softplus(-F.col("label") * F.col("m"))).alias("log_loss"),
        F.sum((F.when(F.col("m") > 0, 1).otherwise(-1) == F.col("label")).cast("long")).alias("n_correct"))


# DuckDB: training and test rows per year, each year's records rebuilt from the
# deliveries received before it.
YEARLY_COUNTS_SQL = f"""
WITH dist AS (SELECT DISTINCT * FROM screenings),
years AS (SELECT DISTINCT year(visit_ts) AS y FROM dist),
cases AS (SELECT y, make_timestamp(y, 1, 1, 0, 0, 0) AS cut FROM years
          UNION ALL SELECT NULL, TIMESTAMP '9999-01-01'),
known AS (SELECT cases.y, cases.cut, d.*, max(received_ts) OVER (PARTITION BY cut, record_id) AS mx
          FROM cases JOIN dist d ON d.received_ts::TIMESTAMP < cases.cut),
top AS (SELECT *, count(*) OVER (PARTITION BY cut, record_id) AS c FROM known WHERE received_ts = mx),
ok AS (SELECT * FROM top WHERE c = 1 AND event_10y IN (0, 1)
       AND {' AND '.join(f'{c} IS NOT NULL AND isfinite({c}::DOUBLE)' for c in SCREENING_FEATURES)}),
train AS (SELECT y, count(*) AS n FROM ok WHERE y IS NOT NULL AND visit_ts::TIMESTAMP < cut GROUP BY y),
test AS (SELECT year(visit_ts) AS y, count(*) AS n FROM ok WHERE y IS NULL GROUP BY ALL)
SELECT y, train.n, test.n FROM train JOIN test USING (y)"""

RESULT = "year int, n_train bigint, n_test bigint, log_loss double, n_correct bigint"
