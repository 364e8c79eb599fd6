"""From raw documents to token ids: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.llm.line_dedup import remove_repeated_lines
from sparselogit.llm.minhash import near_duplicates
from sparselogit.llm.mixing import apply_mix
from sparselogit.llm.quality import document_statistics, fit_quality, keep_good, training_labels
from sparselogit.llm.subword import default_model, encode_pieces
from sparselogit.llm.tables import store
from sparselogit.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, accepts."""
    model = fit_quality(document_statistics(docs), training_labels(read_table(spark, sf_dir, "labels")))
    return keep_good(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; n_chars follows the text.
    A document of which nothing is left goes."""
    left = remove_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & (F.trim("text") == "")
    return left.filter(~F.coalesce(emptied, F.lit(False))).select(
        *[F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col(c)).alias(c)
          if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    gone = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return apply_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed documents with their piece ids in column token_ids."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("SentencePiece encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store(stage(spark, docs, sf_dir), f"pipeline-stage-{number}")
    return docs
