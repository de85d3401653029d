"""From raw documents to training shards, as stages that each read what the one before has written.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import decontamination, language, mixing, shards, similarity
from claimflow.llm.texts import read
from claimflow.session import new_run_dir


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language; those without a letter, or unlike every language learned, go."""
    found = language.identify(docs, language.fit_on_documents(docs))
    return found.filter(~F.col("rejected")).select(*docs.columns)


def deduplicated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share 80 % of their runs of five words."""
    return similarity.one_per_component(docs, words=5, percent=80)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.decontaminate(docs, read(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard."""
    return shards.assign_shards(docs)


STAGES = [
    ("language identification", identified),
    ("near-duplicate join", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared work folder and read again."""
    docs, folder = read(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
