"""From raw documents to a training mix, stage by stage.

Documents of poor quality go; of near copies one stays; documents that hold
benchmark items go; secrets are blanked out; and sources are mixed to their
target weights. Each stage's result is written before the next one reads it,
so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.llm.decontaminate import without_leaks
from transitwx.llm.mixing import mix_sources
from transitwx.llm.near_duplicates import without_near_copies
from transitwx.llm.quality import without_rejected
from transitwx.llm.secrets import without_secrets
from transitwx.llm.store import stored
from transitwx.session import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like the ones labelled of good quality."""
    return without_rejected(docs, spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1"))


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def secret_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, secrets blanked out."""
    return without_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with the number of ``copies`` it takes of each."""
    mixed = mix_sources(docs)
    return mixed.withColumn("copies", F.col("mix.copies")).where("copies > 0").drop("mix")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_deduplication),
    ("benchmark decontamination", decontamination),
    ("secret removal", secret_removal),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of all stored documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
