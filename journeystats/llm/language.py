"""Language of texts by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed runs of one to three letters. Each language has
several centroids, found by spherical k-means, since one language is written in
several ways. The centroid with the largest cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import materialize

FEATURES = 4096
CENTROIDS = 4
#: Texts per language whose vectors the centroids are fitted on, about; the document frequencies use all texts.
SAMPLE_TEXTS = 2000
#: Texts and characters that are taken from a batch at once.
TEXTS_AT_ONCE, CHARS_AT_ONCE = 256, 1 << 20
#: Texts whose letter runs are counted at once: so few that what is worked on stays in the processor's cache.
TEXTS_COUNTED = 16
#: One bit for each code point that is a letter; small, since it is sent out with the functions below.
LETTERS = np.packbits(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
GAP = 32


def letter_runs(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts of hashed letter runs, a row for each text, and whether each has letters, for a few texts at a time.

    Anything but letters is a gap. Each run of letters has one gap after it, and the first text may also begin with one.
    """
    letters = np.unpackbits(LETTERS).view(bool)
    for start in range(0, len(texts), TEXTS_COUNTED):
        some = [t.lower() + "\n" for t in texts[start : start + TEXTS_COUNTED]]
        codes = np.frombuffer("".join(some).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        lengths = [len(t) for t in some]
        letter = letters[codes]
        codes[~letter] = GAP
        known = np.logical_or.reduceat(letter, np.cumsum([0, *lengths[:-1]]))
        kept = letter | np.concatenate(([start == 0], letter[:-1]))
        codes, row = codes[kept].astype(np.uint64), np.repeat(np.arange(len(some)) * FEATURES, lengths)[kept]
        found = np.zeros(len(some) * FEATURES, np.int64)
        run = np.zeros(len(codes), np.uint64)
        for length in range(3):
            run = run[: len(codes) - length] * np.uint64(0x9E3779B97F4A7C15)
            run += codes[length:] + np.uint64(length + 1)
            place = run >> np.uint64(29)
            place ^= run
            place *= np.uint64(0xBF58476D1CE4E5B9)
            place >>= np.uint64(52)
            same = row[: len(run)] == row[length:]  # else the run reaches into the next text
            found += np.bincount((place.view(np.int64) + row[: len(run)])[same], minlength=len(found))
        yield found.reshape(len(some), FEATURES), known


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    start, chunk, size = 0, [], 0
    for i, text in enumerate(texts):
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if len(chunk) == TEXTS_AT_ONCE or size > CHARS_AT_ONCE:
            yield start, chunk
            start, chunk, size = i + 1, [], 0
    if chunk:
        yield start, chunk


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def spherical_centroids(vectors: np.ndarray, k: int = CENTROIDS, steps: int = 20) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors; each start is the vector farthest from the ones before."""
    centres = _unit(vectors.mean(0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack((centres, vectors[np.argmin((vectors @ centres.T).max(1))]))
    for _ in range(steps):
        nearest = (vectors @ centres.T).argmax(1)
        centres = _unit(np.stack([vectors[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


class LanguageModel:
    """Centroids of each language and the weights of the features; a few vectors per language."""

    def __init__(self, languages: list[str], centroids: np.ndarray, weights: np.ndarray):
        self.languages, self.centroids, self.weights = languages, centroids, weights

    def classify(self, texts: list[str], max_distance: float) -> Iterator[tuple[str, float]]:
        for counts, letters in letter_runs(texts):
            cosines = _unit(np.log1p(counts) * self.weights) @ self.centroids.T if self.languages else np.zeros((len(counts), 1))
            for row, some in zip(cosines, letters, strict=True):
                best, score = int(row.argmax()), float(min(1.0, row.max()))
                known = some and self.languages and 1 - score <= max_distance
                yield (self.languages[best], score) if known else ("und", 0.0)


def sample_texts(rows: DataFrame) -> DataFrame:
    """About ``SAMPLE_TEXTS`` different texts of each language, chosen by a hash; copies of a text enter once."""
    key = F.xxhash64("text")
    sizes = rows.groupBy("lang").agg((F.lit(float(SAMPLE_TEXTS)) / F.approx_count_distinct(key, 0.02)).alias("share"))
    rows = rows.join(materialize(sizes, "languages"), "lang")
    return rows.where(F.pmod(key, F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("lang", "text").distinct()


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on rows with a text and a language; others are left out.

    Document frequencies cover all rows. Centroids are fitted on about ``SAMPLE_TEXTS`` different texts
    of each language, one task per language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for _, texts in _chunks(batch["text"]):
                for counts, _ in letter_runs(texts):
                    seen += np.count_nonzero(counts, axis=0)
                total += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array([seen.astype("<i8").tobytes()]), pa.array([total])], ["counts", "texts"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _chunks(batch["text"]):
                counts = [c.astype("<f4").tobytes() for rows, _ in letter_runs(texts) for c in rows]
                yield pa.RecordBatch.from_arrays([batch["lang"].slice(start, len(texts)), pa.array(counts, pa.binary())], ["lang", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seen, total in zip(batch["counts"], batch["texts"], strict=True):
                values = np.frombuffer(seen.as_py(), "<i8")
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.concatenate(([total.as_py()], values)))], ["feature", "n"])

    counted = rows.select("text").mapInArrow(count, "counts binary, texts long")
    sums = counted.mapInArrow(add, "feature long, n long").groupBy("feature").agg(F.sum("n"))
    frequency = np.zeros(FEATURES + 1)
    for feature, n in sums.collect():  # one row for each feature
        frequency[feature + 1] = n
    weights = np.log((1 + frequency[0]) / (1 + frequency[1:])) + 1

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack([np.frombuffer(c, "<f4") for c in sorted(group["counts"])])
        found = spherical_centroids(_unit(np.log1p(counts) * weights))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype("<f8").tobytes() for c in found]})

    fitted = sample_texts(rows).mapInArrow(vectors, "lang string, counts binary").groupBy("lang").applyInPandas(centres, "lang string, centroid binary")
    fitted = sorted((lang, bytes(c)) for lang, c in fitted.collect())  # a few vectors per language
    return LanguageModel([lang for lang, _ in fitted], np.array([np.frombuffer(c, "<f8") for _, c in fitted]).reshape(-1, FEATURES), weights)


def identify_languages(docs: DataFrame, model: LanguageModel, max_distance: float = 1.0, text_col: str = "text", keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` (cosine, 0 to 1) for every row.

    The language is ``und`` if the text is null, has no letters, or is farther than
    ``max_distance`` (1 minus the cosine) from every centroid.
    """
    rows = docs.select(*keep, F.col(text_col).alias("__text"))
    kept = rows.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, texts in _chunks(batch["__text"]) for x in model.classify(texts, max_distance)]
            langs, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"])

    schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes[:-1])
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double")
