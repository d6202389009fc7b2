"""Turn raw documents into a training corpus, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder with the corpus tables, and returns the documents it keeps; the last one
returns where each document's token ids are stored. ``run`` applies all stages
to the ``documents`` table and stores every stage's result, so a job that stops
loses one stage at most and no plan grows over several of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import leaks, mixing, near_copies, queries, toxicity
from tillwise.sources.workspace import checkpointed, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the ``labels`` table, does not reject.

    Null and empty texts score as texts without known words; rows are judged by
    text alone, so repeated rows share one fate.
    """
    model = toxicity.train_toxicity(docs, queries.read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < toxicity.TOXIC_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, the first in the table, of each group of near-copies.

    Rows are told apart by their place, so of rows with the same text one stays
    whether their ids are equal, different or null. Texts without words are no
    copies of each other and all stay.
    """
    place = "row"
    while place in docs.columns:
        place += "_"
    placed = checkpointed(docs.withColumn(place, F.monotonically_increasing_id()))
    classes = near_copies.find_near_copies(placed.select(F.col(place).alias("doc_id"), "text"))
    copies = classes.where("doc_id != class_id").select(F.col("doc_id").alias(place))
    return placed.join(copies, place, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table; null and empty texts hold none."""
    return docs.where(~leaks.is_leaked(F.col("text"), queries.read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to the sources' target weights, in a random order.

    Documents without source are a source of their own.
    """
    return mixing.mix_sources(docs)


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids in the token files.

    Every row has its own place: repeated ones follow each other, those without
    id come first, and null and empty texts hold the end id alone.
    """
    return queries.stored_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``; the result is the last stage's."""
    docs = queries.read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
