"""Who says what in transcripts: roles recovered by a hidden Markov model, then turns in one canonical form.

Messages are cut where a line begins with a speaker's name. Each piece shows a marker,
a length, a number of lines and whether it asks something; the hidden state is the
role. The model is counted from messages whose role is known, and the Viterbi path
gives the roles of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import materialize

ROLES = ("system", "user", "assistant")
#: Names that speakers have in transcripts, by role.
SPEAKERS = {
    "system": "system|developer|instructions?",
    "user": "user|human|customer|client|question|prompter|you|q",
    "assistant": "assistant|ai|bot|chatbot|agent|support|answer|model|a",
}
#: A line's beginning that names the speaker: "User:", "**Human**:", "### Assistant", "<|im_start|>user", "[SYSTEM]".
MARKER = r"(?:[#*>\[(<|\- \t]*(?:{names})[\])>|* \t]*:[* \t]*|(?:#+ ?|<\|(?:im_start\|>)?|\[)(?:{names})(?:\]|\|>)?[ \t]*(?:\n|\z))"
#: Turns of one conversation that a task decodes at once; longer ones are joined by what each stretch allows between its ends.
STRETCH = 1024
LEVELS = {"marker": 4, "length": 12, "lines": 5, "asks": 2, "opens": 2}


def _marker(names: str, anchor: str) -> str:
    return f"(?im){anchor}{MARKER.replace('{names}', names)}"


def pieces(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Messages without a role cut at lines that name a speaker, with the features of :data:`LEVELS`.

    ``known`` is the index of the given role, or null. A message with a known role is one piece and keeps its words. A null text is one empty piece.
    Rows without a conversation are one conversation, rows without a turn come first in theirs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    any_name = "|".join(SPEAKERS.values())
    cuts = F.filter(F.split(F.regexp_replace(text, _marker(any_name, "^"), "\u0001$0"), "\u0001"), lambda x: F.trim(x) != "")
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim(F.col(role_col)))) - 1
    known = F.when(role >= 0, role).cast("int")
    rows = messages.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), known.alias("known"),
        F.posexplode(F.when(known.isNotNull(), F.array(text)).when(F.size(cuts) > 0, cuts).otherwise(F.array(F.lit("")))).alias("piece", "raw"),
    )
    marker: Column = F.lit(0)
    for number, names in enumerate(SPEAKERS.values(), 1):
        marker = F.when(F.col("raw").rlike(_marker(names, r"\A")), number).otherwise(marker)
    content = F.when(F.col("known").isNotNull(), F.col("raw")).otherwise(F.regexp_replace("raw", _marker(any_name, r"\A"), ""))
    rows = rows.select(
        "conv_id", "turn", "piece", F.regexp_replace(content, r"\A\s+|\s+\z", "").alias("content"), marker.alias("marker"), "known",
    )
    size = F.length("content")
    return rows.withColumns({
        "length": F.when(size > 0, F.least(F.floor(F.log2(size.cast("double"))), F.lit(11))).otherwise(0).cast("int"),
        "lines": F.least(F.regexp_count("content", F.lit("\n")), F.lit(4)).cast("int"),
        "asks": F.col("content").rlike(r"[?？]\s*$").cast("int"),
        "opens": (F.coalesce("turn", F.lit(0)) == 0).cast("int"),
        "conversation": F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")),
        "stretch": F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1)).cast("long"),
    })


def fit_roles(cut: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Log probabilities counted from the pieces with known roles: of each feature by role, of the next role, and of the first.

    One is added to each count. A piece with a marker of its own always counts for the marker's role too.
    """
    n = len(ROLES)
    order = Window.partitionBy("conversation", "stretch").orderBy("turn", "piece")
    features = F.array(*(F.struct(F.lit(name).alias("name"), F.col(name).cast("int").alias("level")) for name in LEVELS))
    seen = cut.where("known is not null").select("known", F.explode(features).alias("x")).groupBy("known", "x.name", "x.level").count()
    emitted = {name: np.ones((n, levels)) for name, levels in LEVELS.items()}
    for role, name, level, count in seen.collect():  # roles x levels
        emitted[name][role, level] += count
    for role in range(n):
        emitted["marker"][role, role + 1] += 1 + 10 * emitted["marker"][role].sum()
    steps = np.ones((n + 1, n))
    pairs = cut.withColumn("before", F.lag("known").over(order)).withColumn("first", F.row_number().over(order) == 1)
    pairs = pairs.where("known is not null and (first or before is not null)")
    for before, role, count in pairs.groupBy("before", "known").count().collect():
        steps[n if before is None else before, role] += count
    steps = np.log(steps / steps.sum(1, keepdims=True))
    return {k: np.log(v / v.sum(1, keepdims=True)) for k, v in emitted.items()}, steps[:n], steps[n]


def viterbi(scores: np.ndarray, steps: np.ndarray, entry: np.ndarray, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The best path through ``scores`` (pieces x roles) and the best score of ending in each role.

    ``entry`` holds the score of coming into each role at the first piece; ``last`` fixes the role at the end.
    """
    best, came = entry + scores[0], np.zeros(scores.shape, np.int64)
    for i in range(1, len(scores)):
        ways = best[:, None] + steps
        came[i] = ways.argmax(0)
        best = ways.max(0) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = best.argmax() if last is None else last
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path, best


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of sorted batches in tables that end with a whole stretch, and where its stretches begin and end."""
    held = None
    for batch in chain(batches, [None]):
        table = pa.Table.from_batches([batch]) if batch is not None else None
        held = table if held is None else held if table is None else pa.concat_tables([held, table])
        if held is None or not held.num_rows:
            continue
        held = held.combine_chunks()
        new = np.ones(held.num_rows, bool)
        codes = [held[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("conversation", "stretch")]
        new[1:] = (codes[0][1:] != codes[0][:-1]) | (codes[1][1:] != codes[1][:-1])
        cuts = np.flatnonzero(new)
        end = held.num_rows if batch is None else int(cuts[-1])
        if end:
            yield held.slice(0, end), np.unique(np.append(cuts[cuts < end], end))
        held = held.slice(end)


def recover_roles(
    messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Every piece of every message with its speaker's role and in canonical form.

    Returns ``conv_id``, ``turn``, ``piece`` (number within the message), ``role``, ``content`` (without the
    speaker's name) and ``rendered`` (``<|im_start|>role``, the content and ``<|im_end|>``). A given role that is one of
    :data:`ROLES` stands; any other, null included, is recovered. Repeated messages stay repeated.
    """
    cut = materialize(pieces(messages, id_col, turn_col, role_col, text_col), "pieces")
    emitted, steps, first = fit_roles(cut)
    keys = ["conversation", "stretch"]
    n = len(ROLES)

    def scores(table: pa.Table) -> np.ndarray:
        total = sum(emitted[name][:, table[name].to_numpy()].T for name in LEVELS)
        known = table["known"].to_numpy(zero_copy_only=False)
        given = np.flatnonzero(~np.isnan(known.astype(float)))
        total[given] += np.where(np.arange(n) == known[given, None], 0.0, -1e9)
        return total

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the best score of a stretch for each role before it, or none, and each role at its end
        for table, cuts in _runs(batches):
            found, names = scores(table), table.select(keys).take(pa.array(cuts[:-1]))
            each = [np.stack([viterbi(found[a:b], steps, s)[1] for s in (*steps, first)]).tobytes() for a, b in pairwise(cuts)]
            yield from names.append_column("ways", pa.array(each, pa.binary())).to_batches()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        names, matrices = table["conversation"].to_pylist(), [np.frombuffer(w, float).reshape(n + 1, n) for w in table["ways"].to_pylist()]
        entries, last, came = [], [], []
        for i, (name, matrix) in enumerate(zip(names, matrices, strict=True)):
            if i == 0 or names[i - 1] != name:
                start, ways_in = i, matrix[n:]
                entries.append(None)
            else:
                ways_in = best[:, None] + matrix[:n]
                entries.append(best.tobytes())
            came.append(ways_in.argmax(0))
            best = ways_in.max(0)
            if i + 1 == len(names) or names[i + 1] != name:
                role, back = int(best.argmax()), []
                for j in range(i, start - 1, -1):
                    back.append(role)
                    role = int(came[j][role])
                last += reversed(back)
        entry = pa.array(entries, pa.binary())
        yield from table.select(keys).append_column("entry", entry).append_column("last", pa.array(last, pa.int32())).to_batches()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in _runs(batches):
            found, roles = scores(table), np.empty(table.num_rows, np.int64)
            for a, b in pairwise(cuts):
                entry, last = table["entry"][a].as_py(), table["last"][a].as_py()
                start = first if entry is None else (np.frombuffer(entry, float)[:, None] + steps).max(0)
                roles[a:b] = viterbi(found[a:b], steps, start, last)[0]
            out = table.select(["conv_id", "turn", "piece", "content"]).append_column("role", pa.array([ROLES[r] for r in roles], pa.string()))
            yield from out.to_batches()

    def in_order(rows: DataFrame) -> DataFrame:
        return rows.repartition(*keys).sortWithinPartitions(*keys, "turn", "piece")

    several = cut.groupBy("conversation").agg(F.min("stretch").alias("low"), F.max("stretch").alias("high")).where("low < high")
    long = materialize(several.select("conversation"), "long-conversations")
    part = cut.drop("content", "conv_id").join(long, "conversation", "left_semi")
    between = materialize(in_order(part).mapInArrow(ways, "conversation string, stretch long, ways binary"), "stretches")
    between = between.repartition("conversation").sortWithinPartitions(*keys)
    between = materialize(between.mapInArrow(ends, "conversation string, stretch long, entry binary, last int"), "stretch-ends")
    types = dict(cut.dtypes)
    decoded = in_order(cut.join(between, keys, "left")).mapInArrow(
        decode, f"conv_id {types['conv_id']}, turn {types['turn']}, piece int, content string, role string"
    )
    rendered = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "content", F.lit("<|im_end|>"))
    return decoded.select("conv_id", "turn", "piece", "role", "content", rendered.alias("rendered"))
