"""A Merkle manifest of a table: one root digest for all rows, and a proof for each.

Every group of rows has a tree, and the roots of these trees have one above them. A node is
the SHA-256 of its children's digests as hexadecimal text. That text is as long as one block of
SHA-256, so the state of the hash between two children is eight words. Each parent retains a
copy of that state before every child's slot. To fold a changed row into a new root, the state
before the row's slot is resumed with the new digest and the siblings to its right; those to its
left are never read again.

``hashlib`` can copy a state but not store one, so the compression step is written in NumPy, for
many nodes at once. Trees are cut into blocks of 12 levels, each built by one task; the tops of
the blocks are the leaves of the next tier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeystats.sources import cut_lineage

from .tables import materialize

LEVELS = 12  # of a tree that one block holds


def _primes(n: int) -> list[int]:
    return [p for p in range(2, 6 * n) if all(p % q for q in range(2, isqrt(p) + 1))][:n]


def _cube_root(n: int) -> int:
    root = round(n ** (1 / 3))
    while root**3 > n:
        root -= 1
    while (root + 1) ** 3 <= n:
        root += 1
    return root


#: SHA-256 starts from the first 32 fractional bits of the square roots of the first 8 primes, and
#: adds those of the cube roots of the first 64.
START = np.array([isqrt(p << 64) & 0xFFFFFFFF for p in _primes(8)], np.uint32)
ROUNDS = [np.uint32(_cube_root(p << 96) & 0xFFFFFFFF) for p in _primes(64)]
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The hash states (n, 8) after one more block of 16 words for each (n, 16)."""
    def turn(x, by):
        return (x >> by) | (x << (32 - by))

    w = list(np.ascontiguousarray(blocks.T))
    for t in range(16, 64):
        x, y = w[t - 15], w[t - 2]
        w.append(w[t - 16] + (turn(x, 7) ^ turn(x, 18) ^ (x >> 3)) + w[t - 7] + (turn(y, 17) ^ turn(y, 19) ^ (y >> 10)))
    a, b, c, d, e, f, g, h = np.ascontiguousarray(states.T)
    for k, word in zip(ROUNDS, w, strict=True):
        one = h + (turn(e, 6) ^ turn(e, 11) ^ turn(e, 25)) + (g ^ (e & (f ^ g))) + k + word
        two = (turn(a, 2) ^ turn(a, 13) ^ turn(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], 1)


def _text(digests: np.ndarray) -> np.ndarray:
    """Digests (n, 8) as hexadecimal text, n rows of 64 bytes."""
    return HEX[(digests[:, :, None] >> np.arange(28, -1, -4, dtype=np.uint32)) & 15].reshape(-1, 64)


def _add(states: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The states after one more child's digest."""
    return absorb(states, _text(digests).view(">u4").astype(np.uint32))


def _finish(states: np.ndarray, children: np.ndarray) -> np.ndarray:
    """The digests of parents that have taken in all of their ``children`` (a count for each)."""
    last = np.zeros((len(states), 16), np.uint32)
    last[:, 0], last[:, 15] = 0x80000000, children * 512  # the end mark, and the length in bits
    return absorb(states, last)


def _parse(text: str | bytes) -> np.ndarray:
    """Digests (n, 8) from their hexadecimal texts, one after another."""
    return np.frombuffer(bytes.fromhex(text if isinstance(text, str) else text.decode()), ">u4").reshape(-1, 8).astype(np.uint32)


class Block:
    """Some levels of a tree: the nodes of each level, and the states that their parents retain."""

    def __init__(self, levels: list[np.ndarray], states: list[np.ndarray], fanout: int):
        self.levels, self.states, self.fanout = levels, states, fanout

    @classmethod
    def build(cls, leaves: np.ndarray, height: int, fanout: int) -> Block:
        """``height`` levels above ``leaves``; a last parent may have fewer children than ``fanout``."""
        levels, states = [leaves], []
        for _ in range(height):
            below = levels[-1]
            parents = -(-len(below) // fanout)
            state, before = np.tile(START, (parents, 1)), np.zeros((parents, fanout, 8), np.uint32)
            for slot in range(fanout):
                before[:, slot] = state
                children = below[slot::fanout]
                if len(children):
                    state[:len(children)] = _add(state[:len(children)], children)
            states.append(before)
            levels.append(_finish(state, np.minimum(fanout, len(below) - fanout * np.arange(parents))))
        return cls(levels, states, fanout)

    def stored(self) -> tuple[bytes, bytes]:
        return np.concatenate(self.levels).tobytes(), b"".join(s.tobytes() for s in self.states)

    @classmethod
    def load(cls, nodes: bytes, states: bytes, width: int, fanout: int) -> Block:
        """The block that :meth:`stored` gave, with ``width`` leaves."""
        every, kept, levels, retained = np.frombuffer(nodes, np.uint32).reshape(-1, 8), np.frombuffer(states, np.uint32).reshape(-1, fanout, 8), [], []
        while len(every):
            levels.append(every[:width])
            every, width = every[width:], -(-width // fanout)
            if len(every):
                retained.append(kept[:width])
                kept = kept[width:]
        return cls(levels, retained, fanout)

    def fold(self, new: np.ndarray) -> np.ndarray:
        """The block's top for each leaf, had that leaf alone the digest in ``new``."""
        at = np.arange(len(new))
        for nodes, before in zip(self.levels, self.states, strict=False):
            run, slot = np.divmod(at, self.fanout)
            children = np.minimum(self.fanout, len(nodes) - run * self.fanout)
            state = _add(before[run, slot], new)
            for right in range(1, self.fanout):
                more = np.flatnonzero(slot + right < children)
                if len(more):
                    state[more] = _add(state[more], nodes[at[more] + right])
            new, at = _finish(state, children), run
        return new

    def ways(self) -> list[list[tuple[str, bytes, str]]]:
        """The way to the top from each leaf: on each level the siblings to the left, the state before the slot, those to the right."""
        steps = []
        for nodes, before in zip(self.levels, self.states, strict=False):
            text = _text(nodes).tobytes().decode()
            level = []
            for i in range(len(nodes)):
                first = i - i % self.fanout
                level.append((text[64 * first:64 * i], before[i // self.fanout, i % self.fanout].tobytes(), text[64 * (i + 1):64 * (first + self.fanout)]))
            steps.append(level)
        return [[level[i // self.fanout**up] for up, level in enumerate(steps)] for i in range(len(self.levels[0]))]


STEPS = "array<struct<left: string, state: binary, right: string>>"


def _grow(fanout: int):
    @F.pandas_udf("top string, nodes binary, states binary")
    def grow(digests: pd.Series, tree_size: pd.Series) -> pd.DataFrame:
        rows = []
        for text, size in zip(digests, tree_size, strict=True):
            height = 0
            while size > 1 and height < LEVELS:
                size, height = -(-size // fanout), height + 1
            block = Block.build(_parse(text), height, fanout)
            rows.append((_text(block.levels[-1]).tobytes().decode(), *block.stored()))
        return pd.DataFrame(rows, columns=["top", "nodes", "states"])
    return grow


def _tiers(items: DataFrame, fanout: int, name: str) -> list[DataFrame]:
    """Blocks of the trees over ``items`` (tree, place, tree_size, digest, rest), lowest tier first."""
    tiers, width = [], fanout**LEVELS
    while True:
        blocks = items.groupBy("tree", F.floor(F.col("place") / width).alias("block")).agg(
            F.first("tree_size").alias("tree_size"), F.sort_array(F.collect_list(F.struct("place", "digest", "rest"))).alias("items"),
        )
        grown = _grow(fanout)(F.array_join(F.col("items.digest"), ""), "tree_size")
        tiers.append(materialize(blocks.withColumn("grown", grown).select("tree", "block", "tree_size", "items", "grown.*"), f"{name}-{len(tiers)}"))
        if tiers[-1].where("block > 0").isEmpty():
            return tiers
        items = tiers[-1].select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("tree_size") / width).alias("tree_size"), F.col("top").alias("digest"), F.lit(None).cast("string").alias("rest"),
        )


def _below(blocks: DataFrame, above: DataFrame, fanout: int) -> DataFrame:
    """The way to the root from every item of ``blocks``, given that from the tops of the blocks."""
    @F.pandas_udf(f"array<{STEPS}>")
    def leaf_ways(nodes: pd.Series, states: pd.Series, width: pd.Series) -> pd.Series:
        return pd.Series([Block.load(n, s, w, fanout).ways() for n, s, w in zip(nodes, states, width, strict=True)])

    found = blocks.withColumn("ways", leaf_ways("nodes", "states", F.size("items"))).join(above, ["tree", "block"])
    each = found.select("tree", "way", "subroot", "root", F.inline(F.arrays_zip("items", "ways")))
    return each.select("tree", F.col("items.place").alias("block"), F.col("items.rest").alias("rest"), F.concat("ways", "way").alias("way"), "subroot", "root")


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` by ``order``, and the ``tree_size``.

    The rows are sorted over all tasks; each task then needs only the number of rows that earlier tasks hold of a tree.
    """
    rows = cut_lineage(rows.orderBy("tree", *order)).withColumn("row", F.monotonically_increasing_id())
    rows = rows.withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("tree_size"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for a null, else the value's length in bytes, a colon and the value."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def audit(leaves: DataFrame, by: str, order: str, fanout: int = 2) -> DataFrame:
    """Build the manifest of ``leaves`` and fold every row's present digest into a root of its own.

    ``leaves`` has a row for each row of the data: the columns ``by`` and ``order``, its digest ``leaf``
    (see :func:`leaf_digest`) and ``present``, the digest that the row has now, null if it is the same.
    Rows with equal ``by`` (null is a value) form a tree, sorted by ``order`` and then by digest, nulls
    first; the trees' roots are sorted by ``by``. Parents have ``fanout`` children, the last of a level
    perhaps fewer, and levels are added until one node is left.

    Returns for each row ``by``, ``order``, ``leaf``, ``subroot`` (its tree's), ``root``, ``proof_sha256`` (the
    digest of all siblings on the way to the root), ``folded_root`` and ``verified``: whether that is the root.
    Repeated rows are leaves each. An empty table has no rows and no root.
    """
    rows = materialize(leaves.select(F.struct(F.col(by).alias("by")).alias("tree"), F.col(order).alias("order"), "leaf", "present"), "leaves")
    items = _numbered(rows, ["order", "leaf"]).select("tree", "place", "tree_size", F.col("leaf").alias("digest"), F.struct("order", "present").alias("rest"))
    tiers = _tiers(items, fanout, "manifest")
    tops = tiers[-1].select(F.struct(F.lit(0).alias("by")).alias("tree"), F.col("tree").alias("rest"), F.col("top").alias("digest"))
    forest = _tiers(_numbered(tops, ["rest"]).select("tree", "place", "tree_size", "digest", "rest"), fanout, "forest")

    way = F.array().cast(STEPS)
    above = forest[-1].select("tree", "block", way.alias("way"), F.lit(None).cast("string").alias("subroot"), F.col("top").alias("root"))
    for blocks in reversed(forest):
        above = _below(blocks, above, fanout)
    above = above.select(F.col("rest").alias("tree"), F.lit(0).cast("long").alias("block"), "way", "root")
    above = tiers[-1].select("tree", "block", F.col("top").alias("subroot")).join(above, ["tree", "block"])
    for blocks in reversed(tiers[1:]):
        above = _below(blocks, above, fanout).drop("rest")

    @F.pandas_udf("proof_sha256 array<string>, folded_root array<string>")
    def fold(nodes: pd.Series, states: pd.Series, present: pd.Series, ways: pd.Series) -> pd.DataFrame:
        done = []
        for n, s, changed, way in zip(nodes, states, present, ways, strict=True):
            block = Block.load(n, s, len(changed), fanout)
            rest = "".join(step["left"] + step["right"] for step in way)
            proofs = [
                hashlib.sha256("".join([*(left + right for left, _, right in steps), rest]).encode()).hexdigest() for steps in block.ways()
            ]
            new = block.levels[0].copy()
            others = [i for i, digest in enumerate(changed) if digest is not None]
            if others:
                new[others] = _parse("".join(changed[i] for i in others))
            new = block.fold(new)
            for step in way:
                state = _add(np.tile(np.frombuffer(step["state"], np.uint32), (len(new), 1)), new)
                right = _parse(step["right"])
                for sibling in right:
                    state = _add(state, np.tile(sibling, (len(new), 1)))
                new = _finish(state, len(step["left"]) // 64 + 1 + len(right))
            roots = _text(new).tobytes().decode()
            done.append((proofs, [roots[i:i + 64] for i in range(0, len(roots), 64)]))
        return pd.DataFrame(done, columns=["proof_sha256", "folded_root"])

    folded = tiers[0].join(above, ["tree", "block"]).withColumn("folded", fold("nodes", "states", F.col("items.rest.present"), "way"))
    each = folded.select("tree", "subroot", "root", F.inline(F.arrays_zip("items", F.col("folded.proof_sha256").alias("proof_sha256"), F.col("folded.folded_root").alias("folded_root"))))
    return each.select(
        F.col("tree.by").alias(by), F.col("items.rest.order").alias(order), F.col("items.digest").alias("leaf"), "subroot", "root",
        "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
