"""Pack token sequences for training under several limits at once.

Each task keeps a pool of examples and fills one sequence after another. An example
is a vector: its tokens, one segment, and the tokens that bear loss. The next one
placed is that with the largest dot product with the room left in the sequence, among
those that fit. When none fits, one is cut to fill the sequence up.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POOL = 1024


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class Encoder:
    """Token ids of texts as little-endian 32-bit integers. ``ranks`` are lines of a token in base 64 and its id."""

    #: How texts are cut before byte pairs are merged.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    #: Runs of white space too long for the pattern's search; all but their last character are always one part.
    LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=tokens, special_tokens={"<|endoftext|>": len(tokens)})
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=tokens, special_tokens={})

    def __call__(self, text: str) -> bytes:
        ids, start = array("I"), 0
        for run in self.LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids.extend(self.encoding.encode(text[start:run.start()], allowed_special="all"))
            ids.extend(self.spaces.encode(text[run.start():end]))
            start = end
        ids.extend(self.encoding.encode(text[start:], allowed_special="all"))
        return ids.tobytes()


def place(examples: Iterable[tuple[int, int]], limits: Limits) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (example number, start, length), for examples given as (tokens, leading tokens without loss).

    Every token lies in exactly one piece. The last tokens, too few for a full sequence,
    make sequences whose lengths are powers of two, which need no padding.
    """
    number, start, end, silent = (np.zeros(max(POOL, limits.tokens), np.int64) for _ in range(4))
    most = np.array(limits, float)
    examples, count, more = enumerate(examples), 0, True
    while more or count:
        while more and (count < POOL or (end[:count] - start[:count]).sum() < limits.tokens):
            if (item := next(examples, None)) is None:
                more = False
            elif item[1][0]:
                number[count], (end[count], silent[count]), start[count] = item[0], item[1], 0
                count += 1
        left = int((end[:count] - start[:count]).sum())
        if not left:
            return
        size = limits.tokens if more or left >= limits.tokens else 1 << (left.bit_length() - 1)
        room, pieces = np.array([size, limits.segments, limits.loss_tokens]), []
        while room[0] and room[1] and count:
            tokens, loss = end[:count] - start[:count], end[:count] - np.maximum(start[:count], silent[:count])
            fits = (tokens <= room[0]) & (loss <= room[2])
            if fits.any():
                weight = room / most**2
                i = int(np.argmax(np.where(fits, tokens * weight[0] + weight[1] + loss * weight[2], -1.0)))
                length = int(tokens[i])
            else:
                part = np.minimum(np.minimum(tokens, room[0]), np.maximum(silent[:count] - start[:count], 0) + room[2])
                i = int(np.argmax(part * (limits.tokens << 20) + np.minimum(tokens, limits.tokens << 10)))  # the longest of those
                length = int(part[i])
                if not length:
                    break
            pieces.append((int(number[i]), int(start[i]), length))
            borne = max(0, int(start[i]) + length - max(int(start[i]), int(silent[i])))
            room -= (length, 1, borne)
            start[i] += length
            if start[i] == end[i]:
                count -= 1
                for column in (number, start, end, silent):
                    column[i] = column[count]
        yield pieces


def pack_documents(
    docs: DataFrame, ranks_file: str, end_id: int, limits: Limits = Limits(),
    id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
) -> DataFrame:
    """Encode every row, append ``end_id`` and pack all tokens into sequences within ``limits``.

    Returns one row for each piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``tokens`` (little-endian 32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence. The text of ``prompt_col``, if named, comes first and bears no loss. Null texts
    are empty, so such a row is the end token alone. Repeated rows are packed each.
    """
    spark = docs.sparkSession
    with open(ranks_file, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())  # one file of fixed size
    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), prompt.alias("prompt"))
    end = np.array([end_id], "<u4").tobytes()
    kind = pa.schema([("start", pa.int64()), ("tokens", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(vocabulary.value)
        open_texts: dict[int, list] = {}  # of the examples in the pool: id, tokens, and how many are not placed yet

        def examples() -> Iterator[tuple[int, int]]:
            number = 0
            for batch in batches:
                for name, text, before in zip(batch["doc_id"], batch["text"], batch["prompt"], strict=True):
                    silent = encode(before.as_py() or "")
                    ids = silent + encode(text.as_py() or "") + end
                    open_texts[number] = [name, ids, len(ids) // 4]
                    number += 1
                    yield len(ids) // 4, len(silent) // 4

        def batch_of(names: list, columns: list) -> pa.RecordBatch:
            arrays = [pa.array(c, f.type) for c, f in zip(zip(*columns, strict=True), kind, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array([n.as_py() for n in names], names[0].type), *arrays], ["doc_id", *kind.names])

        names, columns, held = [], [], 0
        first = TaskContext.get().partitionId() << 33  # each task numbers its own range
        for sequence, pieces in enumerate(place(examples(), limits), first):
            offset = 0
            for number, start, length in pieces:
                entry = open_texts[number]
                names.append(entry[0])
                columns.append((start, entry[1][4 * start:4 * (start + length)], len(entry[1]) // 4, sequence, offset))
                offset += length
                entry[2] -= length
                if not entry[2]:
                    del open_texts[number]
            held += offset
            if held > 1 << 20:
                yield batch_of(names, columns)
                names, columns, held = [], [], 0
        if names:
            yield batch_of(names, columns)

    types = dict(rows.dtypes)
    return rows.mapInArrow(run, f"doc_id {types['doc_id']}, start long, tokens binary, doc_tokens long, sequence_id long, offset long")
