"""Benchmark decontamination: find the passages that documents share with test items, and cut them out.

The test items form a generalised suffix automaton over words: a path from its start spells any
run of words that some item contains. A document is streamed through it word by word; the automaton
always knows the longest run ending here that an item contains. Where that run reaches the length
limit, its words are hits and the state tells which items hold it.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import materialize, row_key

#: Words are runs of digits, letters and anything outside ASCII, with A-Z in lower case; all else parts them.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
PART = 1 << 20  # bytes of a text that are held as words at a time


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of ``text``, part by part."""
    plain, start = text.encode("utf-8", "replace").translate(PLAIN), 0
    while start < len(plain):
        end = plain.find(b" ", start + PART)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


class Automaton:
    """Generalised suffix automaton of word sequences, with the windows of each marked at its state.

    A window is any ``window`` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        items = [(name, [self.numbers.setdefault(w, len(self.numbers)) for w in words]) for name, words in items]
        steps, link, length = [{}], [0], [0]  # state 0 is the start
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word, steps, link, length)
        self.link = link
        marks: dict[int, dict[int, set[str]]] = {}  # state: window length: items
        for name, words in items:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words):
                state = steps[state][word]
                while length[link[state]] >= size:
                    state = link[state]
                if i + 1 >= size:
                    marks.setdefault(state, {}).setdefault(size, set()).add(name)
        self.marks = {state: tuple((size, *names) for size, names in found.items()) for state, found in marks.items()}
        self.length = length
        #: The shortest run that ends a window in each state. Suffix links lead to shorter runs, so parents come first.
        self.least = [max(length) + 1] * len(link)
        for state in sorted(range(1, len(link)), key=length.__getitem__):
            self.least[state] = min(self.least[link[state]], *marks.get(state, ()), self.least[state])
        self.steps = {state * len(self.numbers) + word: target for state, out in enumerate(steps) for word, target in out.items()}

    @staticmethod
    def _extend(last: int, word: int, steps: list[dict], link: list[int], length: list[int]) -> int:
        """The state of the run at ``last`` with one more word; adds the states that it needs."""
        def split(before: int, target: int) -> int:
            """The state of the runs at ``target`` that are no longer than one more than those at ``before``."""
            if length[target] == length[before] + 1:
                return target
            steps.append(dict(steps[target]))
            link.append(link[target])
            length.append(length[before] + 1)
            copy = link[target] = len(steps) - 1
            while steps[before].get(word) == target:
                steps[before][word] = copy
                if not before:
                    break
                before = link[before]
            return copy

        if word in steps[last]:
            return split(last, steps[last][word])
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        new = len(steps) - 1
        while word not in steps[last]:
            steps[last][word] = new
            if not last:
                return new
            last = link[last]
        link[new] = split(last, steps[last][word])
        return new

    def search(self, parts: Iterable[list[bytes]]) -> tuple[int, list[list[int]], set[str]]:
        """The number of words, the hit runs as [first, end) in order, and the items that they belong to."""
        number, steps, link, length, least, size = self.numbers.get, self.steps.get, self.link, self.length, self.least, len(self.numbers)
        state = run = at = 0
        hits: list[list[int]] = []
        found: set[str] = set()
        for words in parts:
            for at, word in enumerate(map(number, words), at + 1):
                if word is None:
                    state = run = 0
                    continue
                while (target := steps(state * size + word)) is None and state:
                    state = link[state]
                    run = length[state]
                if target is None:
                    continue
                state, run = target, run + 1
                if run >= least[state]:
                    longest, here = 0, state
                    while here:
                        for size_here, *names in self.marks.get(here, ()):
                            if size_here <= run:
                                longest = max(longest, size_here)
                                found.update(names)
                        here = link[here]
                    first = at - longest
                    while hits and hits[-1][1] >= first:
                        first = min(first, hits.pop()[0])
                    hits.append([first, at])
        return at, hits, found


RUNS = "array<struct<first: long, end: long>>"


def find_test_items(
    docs: DataFrame, items: DataFrame, window: int = 10, max_words: int = 500_000,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """For each row of ``docs``, the runs of words that it shares with ``items``, ``window`` words or more.

    An item of fewer words is found where it stands whole. Returns ``doc_id``, ``row_key``, ``n_words``, ``n_hit``
    (words in such runs), ``runs`` (of the form [first, end), counted in words) and ``items`` (ids as text,
    sorted). Null texts have no words; items without words are never found; repeated items count once and items
    without an id have an empty one. Repeated documents have a row each.

    One automaton holds ``max_words`` words of items, which take about 600 bytes each in every Python worker.
    Further items go to further automata; each costs another pass over the documents.
    """
    spark = docs.sparkSession
    tests = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.coalesce(item_text_col, F.lit("")).alias("text"))
    size = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = 1 + size // (2 * max_words)  # a word and what parts it from the next take two characters at least

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        automaton = Automaton([(item, [w for part in words_of(text) for w in part]) for item, text in zip(rows["item"], rows["text"], strict=True)], window)
        return pd.DataFrame({"shard": rows["shard"][:1], "automaton": [pickle.dumps(vars(automaton))]})

    built = materialize(tests.withColumn("shard", F.pmod(F.xxhash64("item", "text"), F.lit(shards))).groupBy("shard").applyInPandas(build, "shard long, automaton binary"), "automata")
    rows = docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))

    def search_with(stored) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = Automaton((), window)
            vars(automaton).update(pickle.loads(stored.value))
            for batch in batches:
                found = [automaton.search(words_of(text.as_py() or "")) for text in batch["text"]]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"], batch["row_key"], pa.array([f[0] for f in found], pa.int64()),
                    pa.array([[{"first": a, "end": b} for a, b in f[1]] for f in found], pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                    pa.array([sorted(f[2]) for f in found], pa.list_(pa.string())),
                ], ["doc_id", "row_key", "n_words", "runs", "items"])

        return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, row_key binary, n_words long, runs {RUNS}, items array<string>")

    names = [r.shard for r in built.select("shard").collect()] or [None]
    stored = (built.where(F.col("shard") == name).first().automaton if name is not None else pickle.dumps(vars(Automaton((), window))) for name in names)
    passes = [search_with(spark.sparkContext.broadcast(automaton)) for automaton in stored]
    found = passes[0] if len(passes) == 1 else _together(passes)
    covered = F.aggregate(  # runs of several automata may overlap
        F.array_sort("runs"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, r: F.struct((a["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(a["end"], r["first"]))).alias("n"), F.greatest(a["end"], r["end"]).alias("end")),
    )
    return found.select("doc_id", "row_key", "n_words", covered["n"].alias("n_hit"), "runs", "items")


def _together(passes: list[DataFrame]) -> DataFrame:
    """The results of several passes over the same rows."""
    rows = reduce(DataFrame.unionAll, passes).groupBy("row_key").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_set("runs")).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"), (F.count("*") / len(passes)).cast("int").alias("copies"),
    )
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "row_key", "n_words", "runs", "items")


WORD = re.compile(rb"[^ ]+")


def cut_runs(text: str, runs: list) -> str:
    """``text`` without the words of ``runs`` and what stands between them."""
    data, kept, start = text.encode("utf-8", "replace"), [], 0
    places = WORD.finditer(data.translate(PLAIN))
    at = -1
    for run in sorted(runs, key=lambda r: r["first"]):
        while at < run["first"]:
            at, word = at + 1, next(places)
        kept.append(data[start:max(start, word.start())])
        while at < run["end"] - 1:
            at, word = at + 1, next(places)
        start = max(start, word.end())
    return b"".join([*kept, data[start:]]).decode()


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5, **columns) -> DataFrame:
    """``docs`` without the passages of ``items``, and without the rows of which they cover more than ``max_share``.

    Further arguments are those of :func:`find_test_items`. All columns stay, and rows without such passages stay as they are.
    """
    id_col, text_col = columns.get("id_col", "doc_id"), columns.get("text_col", "text")
    hits = find_test_items(docs, items, window, **columns).where("n_hit > 0").select(
        F.col("row_key").alias("__key"), F.col("runs").alias("__runs"), (F.col("n_hit") > max_share * F.col("n_words")).alias("__drop"),
    ).dropDuplicates(["__key"])

    @F.pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([text if r is None else cut_runs(text, list(r)) for text, r in zip(texts, runs, strict=True)], dtype=object)

    marked = docs.withColumn("__key", row_key(id_col, text_col)).join(materialize(hits, "test-item-hits"), "__key", "left")
    kept = marked.where("__drop is null or not __drop")
    return kept.withColumn(text_col, F.when(F.col("__runs").isNull(), F.col(text_col)).otherwise(cut(text_col, "__runs"))).select(docs.columns)
