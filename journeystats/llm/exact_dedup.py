"""Exact duplicates of texts, found by progressive refinement.

Documents are grouped by length, then by the hash of a short prefix. Only the
groups that still hold two or more documents have their whole text hashed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import SPACES, materialize, row_key

#: Characters of the normalised text whose hash refines the groups of equal length.
PREFIX_CHARS = 128


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
    ``row_key``: one row for each document that shares its length and prefix with
    another one. With ``digests`` every document is returned, with its digest, and
    the texts are read once instead of twice.

    Of equal texts the longest original stays, then the one with the smallest id.
    A null text counts as empty. Exactly one of several repeated rows is kept. A null
    id comes after all others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.regexp_replace(text, SPACES, "")
    digest = F.unhex(F.sha2(bare, 256)).alias("digest")
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row_key"),
        F.length(text).alias("points"), F.length(bare).alias("size"),
        F.xxhash64(F.substring(bare, 1, PREFIX_CHARS)).alias("prefix"), digest,
    )
    compact = ["doc_id", "row_key", "points", "size", "prefix", "digest"]
    numbered = F.monotonically_increasing_id().alias("row")  # stored with the row, so it stays the same
    if digests:
        rows = materialize(rows.select(*compact, numbered), "digests")
    shared = materialize(
        rows.groupBy("size", "prefix").agg(F.count("*").alias("n")).where("n > 1").select("size", "prefix"), "shared-prefixes"
    )
    survivors = rows.join(shared, ["size", "prefix"], "left_semi")
    if not digests:
        rows = survivors = materialize(survivors.select(*compact, numbered), "digests")
    groups = materialize(
        survivors.groupBy("digest")
        .agg(F.min(F.struct((-F.col("points")).alias("less"), F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "equal-texts",
    )
    alone = F.col("group_size").isNull()
    return rows.join(groups, "digest", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )
