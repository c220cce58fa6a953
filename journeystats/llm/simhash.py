"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

A 64-bit fingerprint is cut into blocks, two more than the number of bits in which
linked fingerprints may differ, so two linked fingerprints agree in at least two
blocks. For every pair of blocks the fingerprints are sorted by the Gray rank of
their bits with that pair in front. Those that share the pair's bits form an upper
node of the index; only within it are fingerprints compared. Large nodes have leaves
of neighbours in Gray order. A leaf stores the bits that all its members share, and
two leaves are skipped as a whole if the shared bits alone differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .tables import materialize, row_key

HASH_SEED = 42
LEAF = 64
#: A node larger than this is compared by several tasks, one for each pair of its parts.
NODE_PART = 8192
#: Rows and pairs handled at once; they bound memory, not what is compared.
ROWS_AT_ONCE, PAIRS_AT_ONCE = 1 << 18, 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of ``text`` (UTF-8) over runs of ``shingle_words`` words, ASCII letters in lower case.

    A bit is set if it is set in more than half the hashes. A shorter text is one
    run; a text without words has fingerprint 0.
    """
    words = text.lower().split()  # of bytes: the six ASCII white-space characters and A to Z only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    runs = zip(starts[:last].tolist(), ends[-last:].tolist(), strict=True)
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in runs], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    full = len(bits) // 255 * 255  # sums of 255 bits fit into a byte, which is much faster
    counts = bits[:full].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64) + bits[full:].sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``row_key`` and ``fingerprint`` (a long with the 64 bits) of every row; a null text has no words."""
    rows = docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(codes.view(np.int64))], ["doc_id", "row_key", "fingerprint"])

    types = dict(rows.dtypes)
    return rows.mapInArrow(run, f"doc_id {types['doc_id']}, row_key binary, fingerprint long")


def _index_entries(codes: DataFrame, max_distance: int) -> DataFrame:
    """One row for each ``fingerprint`` and pair of blocks: ``node``, ``part``, ``code`` and ``fingerprint``.

    ``code`` has the bits of the pair in front, ``node`` names the pair and these bits.
    Rows come sorted by node and Gray rank; a part is a run of at most ``NODE_PART`` rows of a node.
    """
    edges = [round(i * 64 / (max_distance + 2)) for i in range(max_distance + 3)]
    blocks = list(zip(edges, edges[1:], strict=False))
    entries = []
    for table, pair in enumerate(combinations(blocks, 2)):
        code, room = F.lit(0).cast("long"), 64
        for low, high in [*pair, *(b for b in blocks if b not in pair)]:
            room -= high - low
            bits = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
            code = code.bitwiseOR(F.shiftleft(bits, room))
        shared = sum(high - low for low, high in pair)
        entries.append(F.struct(code.alias("code"), F.lit(table << 48).alias("table"), F.lit(64 - shared).alias("own")))
    rows = codes.select("fingerprint", F.explode(F.array(*entries)).alias("x")).select("fingerprint", "x.*")
    rank = F.col("code")
    for step in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, step))
    rows = rows.select("fingerprint", "code", (F.col("table") + F.expr("shiftrightunsigned(code, own)")).alias("node"), rank.alias("rank"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("rank"))
    return rows.select("node", F.floor((place - 1) / NODE_PART).alias("part"), "code", "fingerprint")


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as the links ``a``-``b``, at most one for each fingerprint."""
    nodes, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    i, j = place[: len(a)], place[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        for end in (i, j, root[i], root[j]):
            np.minimum.at(after, end, low)
        after = after[after]
        if (after == root).all():
            return nodes[root != np.arange(len(nodes))], nodes[root[root != np.arange(len(nodes))]]
        root = after


class _Links:
    """Collects links and reduces them to a forest whenever there are many."""

    def __init__(self):
        self.parts, self.size = [], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.parts.append((a, b))
        self.size += len(a)
        if self.size > PAIRS_AT_ONCE:
            self.parts = [self.forest()]
            self.size = len(self.parts[0][0])

    def forest(self) -> tuple[np.ndarray, np.ndarray]:
        a, b = (np.concatenate([np.empty(0, np.uint64), *x]) for x in (zip(*self.parts, strict=True) if self.parts else ((), ())))
        return _forest(a, b)


def _compare_leaves(x: np.ndarray, y: np.ndarray, names_x: np.ndarray, names_y: np.ndarray, most: int, links: _Links) -> None:
    """Link the codes of two parts of a node, leaf by leaf; ``x`` and ``y`` are in Gray order and may be one array."""
    cut_x, cut_y = (np.arange(0, len(v), LEAF) for v in (x, y))
    every_y, any_y = np.bitwise_and.reduceat(y, cut_y), np.bitwise_or.reduceat(y, cut_y)
    for start in cut_x:
        leaf, own = x[start:start + LEAF], names_x[start:start + LEAF]
        every, some = np.bitwise_and.reduce(leaf), np.bitwise_or.reduce(leaf)
        apart = np.bitwise_count((every & ~any_y) | (every_y & ~some))  # bits that all of one leaf have and none of the other
        for other in cut_y[(apart <= most) & ((cut_y >= start) | (x is not y))]:
            i, j = np.nonzero(np.bitwise_count(leaf[:, None] ^ y[None, other:other + LEAF]) <= most)
            links.add(own[i], names_y[other + j])


def _link_parts(node: np.ndarray, part: np.ndarray, code: np.ndarray, name: np.ndarray, most: int, links: _Links) -> None:
    """Link the codes within each part of a node. Small parts are compared all at once, row by next row."""
    starts = np.flatnonzero(np.concatenate(([True], (node[1:] != node[:-1]) | (part[1:] != part[:-1]))))
    sizes = np.diff(np.append(starts, len(node)))
    for at in np.flatnonzero(sizes > LEAF):
        own = slice(starts[at], starts[at] + sizes[at])
        _compare_leaves(code[own], code[own], name[own], name[own], most, links)
    ends = np.repeat(np.where(sizes > LEAF, 0, starts + sizes), sizes)
    i = np.arange(len(node))
    for step in range(1, LEAF):
        i = i[i + step < ends[i]]
        if not len(i):
            break
        near = i[np.bitwise_count(code[i] ^ code[i + step]) <= most]
        links.add(name[near], name[near + step])


_FOUND = "a long, b long, node long, part long, codes binary, names binary"


def _search(entries: DataFrame, most: int, part_size: int) -> DataFrame:
    """Links ``a``-``b`` within the parts of nodes, and the parts of those nodes that have several."""
    schema = pa.schema([(c, pa.int64()) for c in ("a", "b", "node", "part")] + [("codes", pa.binary()), ("names", pa.binary())])

    def rows(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = _Links()

        def finish(node, part, code, name):
            _link_parts(node, part, code, name, most, links)
            large = np.flatnonzero(np.concatenate(([True], (node[1:] != node[:-1]) | (part[1:] != part[:-1]))))
            for at, end in zip(large, np.append(large[1:], len(node)), strict=True):
                if part[at] or end - at == part_size:
                    yield rows(node=[node[at]], part=[part[at]], codes=[code[at:end].tobytes()], names=[name[at:end].tobytes()])

        held: list[list[np.ndarray]] = []
        for batch in batches:
            held.append([batch[c].to_numpy() for c in ("node", "part")] + [batch[c].to_numpy().view(np.uint64) for c in ("code", "fingerprint")])
            if sum(len(x[0]) for x in held) < ROWS_AT_ONCE:
                continue
            node, part, *rest = (np.concatenate(x) for x in zip(*held, strict=True))
            # the last part may go on in the next batch
            done = int(np.flatnonzero((node == node[-1]) & (part == part[-1]))[0])
            yield from finish(*(x[:done] for x in (node, part, *rest)))
            held = [[x[done:] for x in (node, part, *rest)]]
        if held:
            yield from finish(*(np.concatenate(x) for x in zip(*held, strict=True)))
        a, b = links.forest()
        yield rows(a=a.view(np.int64), b=b.view(np.int64))

    return entries.mapInArrow(run, _FOUND)


def _search_across(parts: DataFrame, most: int) -> DataFrame:
    """Links between different parts of the same node; each pair of parts is a row, so many tasks share a large node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = _Links()
        for batch in batches:
            for row in batch.to_pylist():
                x, y, names_x, names_y = (np.frombuffer(row[c], np.uint64) for c in ("codes", "other_codes", "names", "other_names"))
                _compare_leaves(x, y, names_x, names_y, most, links)
        a, b = links.forest()
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    other = parts.select("node", F.col("part").alias("other_part"), F.col("codes").alias("other_codes"), F.col("names").alias("other_names"))
    pairs = parts.join(other, "node").where("part < other_part").repartition("node", "part", "other_part")
    return pairs.select("codes", "names", "other_codes", "other_names").mapInArrow(run, "a long, b long")


def near_links(codes: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct ``fingerprint`` values which differ in at most ``max_distance`` bits.

    Fingerprints within that distance are linked directly or through others that
    are, so the components are exact, but not every pair is listed.
    """
    if not 1 <= max_distance <= 14:
        raise ValueError("max_distance must lie between 1 and 14")
    found = materialize(_search(_index_entries(codes, max_distance), max_distance, NODE_PART), "near-links")
    links = found.where("a is not null").select("a", "b")
    parts = found.where("codes is not null").select("node", "part", "codes", "names")
    return links if parts.isEmpty() else links.union(materialize(_search_across(parts, max_distance), "near-links"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in a chain, by at most ``max_distance`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the smallest id of
    the group), ``kept`` (true for one row of each group) and ``row_key``, for every row.
    Documents without words have fingerprint 0 and are linked like any other. A null id
    comes after all others.
    """
    coded = fingerprints(docs, shingle_words, id_col, text_col)
    coded = materialize(coded.withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first")
    distinct = materialize(coded.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    roots = materialize(connected_components(near_links(distinct.select("fingerprint"), max_distance)), "roots")
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    linked = materialize(linked, "linked-fingerprints")
    groups = materialize(linked.groupBy("root").agg(F.min("first").alias("component")), "components")
    members = materialize(linked.join(groups, "root").select("fingerprint", "component"), "members")
    return coded.join(members, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component.doc_id").alias("component_id"),
        (F.col("row") == F.col("component.row")).alias("kept"),
        "row_key",
    )
