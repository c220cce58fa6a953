"""The corpus jobs over the standard tables of a folder: ``documents``, ``pages`` and ``conversations``."""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeystats.sources import work_dir

from .chat import recover_roles
from .decontamination import find_test_items
from .exact_dedup import exact_duplicates
from .html_text import extract_text
from .language import fit_languages, identify_languages
from .mixing import cycled_weights, mix_sources
from .packing import Limits, pack_documents
from .quality import judge_quality
from .secret_scan import clear_cases, find_candidates, fit_filter, scan
from .simhash import near_duplicates
from .tables import materialize
from .warc import read_archives, write_archives


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the one that stays of all documents with the same text apart from white space."""
    return exact_duplicates(_read(spark, base, "documents"), digests=True).drop("row_key")


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document enter a mixture of 150% of the corpus.

    Sources weigh 3, 1, 2 in turn by name; none is repeated more than twice.
    """
    docs = _read(spark, base, "documents")
    mixed = mix_sources(docs, cycled_weights(docs, (3, 1, 2)), budget=1.5, max_repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(_read(spark, base, "documents"), shingle_words=4, max_distance=4).drop("row_key")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of the ids of every piece."""
    return packed(_read(spark, base, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Pieces of packed sequences without their ids: lengths and a CRC-32 instead."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(docs, vocabulary, end_id=1, limits=Limits(tokens=2048, segments=2048, loss_tokens=2048))
    return pieces.select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"), F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return judge_quality(_read(spark, base, "documents")).drop("row_key")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(_read(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to WARC archives, equal payloads once, and read back what the archives hold of each page."""
    folder = work_dir(spark, "llm", f"warc-{uuid.uuid4().hex}")
    archives = write_archives(_read(spark, base, "pages"), folder, date=f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    records = read_archives(archives, folder, payloads=False).where("last")
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = _read(spark, base, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = fit_languages(docs.where(fold != 2))
    return identify_languages(docs, model, keep=("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out")))


def leaked_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every token-like string and every value assigned to a credential's name in the documents, with the chance that it is a credential.

    The filter learns from those cases in the corpus that are clear by themselves.
    """
    candidates = materialize(find_candidates(_read(spark, base, "documents"), path_col="source"), "secret-candidates")
    findings = clear_cases(candidates)
    if findings.select("is_secret").distinct().count() < 2:  # nothing to tell apart
        return candidates.select("doc_id", "place", "candidate", F.lit(None).cast("double").alias("probability"), (F.col("credential_word") == 1).alias("is_secret"))
    return scan(candidates, fit_filter(findings))


def chat_turns(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation turn with its speaker's role, given or recovered, in one canonical form."""
    return recover_roles(_read(spark, base, "conversations"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document stand in passages of 10 words or more from ``benchmark``, and a digest of the items they come from."""
    found = find_test_items(_read(spark, base, "documents"), _read(spark, base, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
