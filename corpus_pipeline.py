"""Prepare the documents of a folder for training: filter, remove copies, mix sources and pack.

Each stage takes the table that the stage before it has written, so a failed run
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeystats.llm.exact_dedup import exact_duplicates
from journeystats.llm.mixing import cycled_weights, mix_sources
from journeystats.llm.quality import judge_quality
from journeystats.llm.queries import packed
from journeystats.llm.simhash import near_duplicates
from journeystats.llm.tables import apply_decisions, mark_rows, materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return apply_decisions(docs, judge_quality(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents whose texts are equal apart from white space."""
    return apply_decisions(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of linked SimHash fingerprints."""
    return apply_decisions(docs, near_duplicates(docs, shingle_words=4, max_distance=4))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw sources by weight up to 150% of all words; a document drawn twice becomes two rows."""
    mixed = mix_sources(docs, cycled_weights(docs, (3, 1, 2)), budget=1.5, max_repeats=2)
    drawn = mixed.where("copies > 0").select("row_key", F.lit(True).alias("__once"), (F.col("copies") > 1).alias("__twice"))
    copies = F.when(F.col("__twice"), F.array(F.lit(1), F.lit(2))).when(F.col("__once"), F.array(F.lit(1)))
    return mark_rows(docs, drawn).withColumn("__copy", F.explode(copies)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 2048."""
    return packed(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
