"""How far each year's screenings have moved away from all earlier years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparselogit.functions.expressions import is_finite
from sparselogit.plans.backtest import utc_year
from sparselogit.plans.screening_data import current_screenings, materialize
from sparselogit.sources.tables import SCREENING_FEATURES, read_table


def largest_share_gaps(spark: SparkSession, cells: DataFrame, years: Sequence[int], parts: int | None = None) -> DataFrame:
    """(feature, year, distance) for every year but the first, from cells (feature, year, value).

    The distance is the largest difference, over all values v, between the share of the
    year's values up to v and the same share in all earlier years; NULL if either has none.

    Cells are first reduced to one row per distinct value, with a count per year. Those rows
    are range partitioned, counted up within each part, and shifted by the sums of the
    parts before it, so no task ever sorts a whole feature.
    """
    upto = [f"upto_{y}" for y in years]
    counted = cells.groupBy("feature", "value").agg(*[F.count_if(F.col("year") <= y).alias(c) for y, c in zip(years, upto)])
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counted.repartitionByRange(parts, "feature", "value").withColumn("part", F.spark_partition_id())
    running = Window.partitionBy("part", "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    local = materialize(spark, ranged.select("part", "feature", "value", *[F.sum(c).over(running).alias(c) for c in upto]),
                        "value-ranks")
    # One row per part and feature.
    sums = local.groupBy("feature", "part").agg(F.min("value").alias("lowest"), *[F.max(c).alias(c) for c in upto])
    lower, whole = Window.partitionBy("feature").orderBy("lowest").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("feature")
    starts = sums.select("feature", "part", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_start") for c in upto],
                         *[F.sum(c).over(whole).alias(f"{c}_all") for c in upto])

    def gap(this: str, last: str):
        rank = {c: F.col(c) + F.col(f"{c}_start") for c in (this, last)}
        size = {c: F.col(f"{c}_all") for c in (this, last)}
        return F.abs(F.try_divide(rank[this] - rank[last], size[this] - size[last]) - F.try_divide(rank[last], size[last]))

    widest = local.join(starts, ["feature", "part"]).groupBy("feature").agg(
        *[F.max(gap(this, last)).alias(str(y)) for y, this, last in zip(years[1:], upto[1:], upto)])
    return widest.unpivot(["feature"], [str(y) for y in years[1:]], "year", "distance").withColumn("year", F.col("year").cast("int"))


def drift_by_year(spark: SparkSession, rows: DataFrame, features: Sequence[str], parts: int | None = None) -> DataFrame:
    """Per year with an earlier one and per feature: finite values, distance and missing shares.

    `rows` hold a year and the features, and are read several times. Rows without a year are left out.
    """
    rows = rows.filter("year is not null")
    sizes = rows.groupBy("year").agg(F.count(F.lit(1)).alias("records"), *[F.count_if(is_finite(F.col(c))).alias(c) for c in features])
    earlier = Window.partitionBy("feature").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.unpivot(["year", "records"], list(features), "feature", "n").select(
        "*", F.sum("n").over(earlier).alias("n_before"), F.sum("records").over(earlier).alias("records_before"))
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())
    if len(years) > 1:
        cells = rows.select("year", *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
            ["year"], list(features), "feature", "value")
        gaps = largest_share_gaps(spark, cells.filter(is_finite(F.col("value"))), years, parts)
    else:
        gaps = spark.createDataFrame([], "feature string, year int, distance double")
    return sizes.filter("records_before is not null").join(gaps, ["year", "feature"], "left").select(
        "year", "feature", "n", "n_before", "distance",
        (1 - F.col("n") / F.col("records")).alias("missing_share"),
        (1 - F.col("n_before") / F.col("records_before")).alias("missing_before"))


def feature_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the fifteen screening features over the current rows of all records, labelled or not."""
    current = current_screenings(read_table(spark, data_dir, "screenings"))
    rows = materialize(spark, current.select(utc_year(F.col("visit_ts")).alias("year"), *SCREENING_FEATURES), "screening-years")
    return drift_by_year(spark, rows, SCREENING_FEATURES)


# DuckDB: the same table, each year's values ranked together with those of all earlier years.
FEATURE_DRIFT_SQL = f"""
WITH dist AS (SELECT DISTINCT * FROM screenings),
lat AS (SELECT *, max(received_ts) OVER (PARTITION BY record_id) AS mx FROM dist),
top AS (SELECT *, count(*) OVER (PARTITION BY record_id) AS c FROM lat WHERE received_ts = mx),
cur AS (SELECT year(visit_ts)::INTEGER AS y, unnest([{', '.join(f"'{c}'" for c in SCREENING_FEATURES)}]) AS feature,
               unnest([{', '.join(f'{c}::DOUBLE' for c in SCREENING_FEATURES)}]) AS v FROM top WHERE c = 1),
cells AS (SELECT y, feature, CASE WHEN isfinite(v) THEN v END AS v FROM cur),
years AS (SELECT DISTINCT y AS year FROM cells WHERE y > (SELECT min(y) FROM cells)),
counts AS (SELECT year, feature, v, count(*) FILTER (WHERE y = year) AS here, count(*) FILTER (WHERE y < year) AS before
           FROM years JOIN cells ON y <= year GROUP BY ALL),
sizes AS (SELECT year, feature, sum(here) AS r, sum(before) AS r0, coalesce(sum(here) FILTER (WHERE v IS NOT NULL), 0) AS n,
                 coalesce(sum(before) FILTER (WHERE v IS NOT NULL), 0) AS n0 FROM counts GROUP BY ALL),
ranks AS (SELECT year, feature, sum(here) OVER w AS a, sum(before) OVER w AS b FROM counts WHERE v IS NOT NULL
          WINDOW w AS (PARTITION BY year, feature ORDER BY v)),
gaps AS (SELECT year, feature, max(abs(a / nullif(n, 0) - b / nullif(n0, 0))) AS distance
         FROM ranks JOIN sizes USING (year, feature) GROUP BY ALL)
SELECT year, feature, n::BIGINT, n0::BIGINT, distance, 1 - n / r, 1 - n0 / r0 FROM sizes LEFT JOIN gaps USING (year, feature)"""
