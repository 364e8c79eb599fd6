"""Document quality: which text statistics predict a quality label.

Three statistics per document, centred and scaled by fixed shifts and factors
so the unpenalised-scale solver converges quickly: log length, the share of
distinct space-separated pieces, and the share of ASCII letters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.operators import scoring
from sparselogit.operators.prepare import hash_split
from sparselogit.operators.training import Layout, fit_many
from sparselogit.plans.screening_data import materialize
from sparselogit.sources.tables import read_table

# Feature names of the document model, the constant first.
DOCUMENT_FEATURES = ["constant", "log_length", "distinct_words", "letters"]
# Coefficients of the fixed quality model used to check the scoring path.
FIXED_QUALITY_MODEL = [3.0, 1.0, 4.5, 5.0]


def document_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, features (NULL when a statistic is undefined) and label = 2q - 1."""
    pieces = F.split(F.col("text"), " ", -1)
    n_pieces = F.size(pieces)
    distinct_share = F.try_divide(F.size(F.array_distinct(pieces)).cast("double"), n_pieces.cast("double"))
    letters = F.length(F.regexp_replace("text", "[^A-Za-z]", ""))
    letter_share = F.try_divide(letters.cast("double"), F.nullif(F.length("text"), F.lit(0)).cast("double"))
    log_length = F.log1p(F.col("n_chars").cast("double")) - 7.0
    feats = [F.lit(1.0), log_length, 4.0 * (distinct_share - 0.75), 8.0 * (letter_share - 0.75)]
    defined = F.lit(True)
    for f in feats[1:]:
        defined = defined & f.isNotNull()
    joined = documents.select("doc_id", "text", "n_chars").join(labels.select("doc_id", "quality"), "doc_id")
    return joined.select(
        F.col("doc_id"),
        F.when(defined & F.col("text").isNotNull() & (F.length("text") > 0), F.array(*feats)).alias("features"),
        (F.col("quality") * 2 - 1).cast("int").alias("label"))


def _inputs(spark, data_dir):
    return read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and class of every labelled document under the fixed model."""
    obs = document_features(*_inputs(spark, data_dir))
    scored = scoring.predict_label(obs, FIXED_QUALITY_MODEL)
    return scored.select("doc_id", "margin", "probability", "prediction", "label")


def document_quality_model(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """Fit the text-statistics model on the training part (lambda 1, one block)
    and report each coefficient with the held-out accuracy."""
    obs = document_features(*_inputs(spark, data_dir)).filter(
        F.col("features").isNotNull() & F.col("label").isin(-1, 1))
    obs = materialize(spark, obs.withColumnRenamed("doc_id", "row_id"), "document-observations")
    obs = hash_split(obs, "row_id", 0.2, 42)
    train = obs.filter(F.col("split") == "train").select(
        F.lit(0).cast("long").alias("model_key"), "label", "features")
    res = fit_many(train, Layout(len(DOCUMENT_FEATURES)), lam, 1)
    beta = res[0].beta if 0 in res else np.zeros(len(DOCUMENT_FEATURES))
    acc = scoring.accuracy(scoring.predict_label(obs.filter(F.col("split") == "test"), beta.tolist()))
    coefs = spark.createDataFrame([(n, float(b) + 0.0) for n, b in zip(DOCUMENT_FEATURES, beta)],
                                  "feature string, coefficient double")
    summary = acc.first()
    return coefs.select("feature", "coefficient",
                        F.lit(summary["n"]).cast("bigint").alias("n_test"),
                        F.lit(summary["n_correct"]).cast("bigint").alias("n_correct"))


# DuckDB: the same statistics of every labelled document, as a WITH clause ending in `docs`.
DOCUMENT_FEATURES_SQL = """
WITH docs AS (
  SELECT doc_id, ln(1 + n_chars) - 7 AS x1,
         4 * (len(list_distinct(string_split(text, ' '))) / len(string_split(text, ' ')) - 0.75) AS x2,
         8 * (length(regexp_replace(text, '[^A-Za-z]', '', 'g')) / nullif(length(text), 0) - 0.75) AS x3,
         2 * quality - 1 AS label
  FROM documents JOIN labels USING (doc_id))
"""

QUALITY_SCORES_SQL = DOCUMENT_FEATURES_SQL + """
SELECT doc_id, m, 1 / (1 + exp(-m)), CASE WHEN 1 / (1 + exp(-m)) > 0.5 THEN 1 WHEN m IS NOT NULL THEN -1 END, label
FROM (SELECT *, 3 + x1 + 4.5 * x2 + 5 * x3 AS m FROM docs)"""
