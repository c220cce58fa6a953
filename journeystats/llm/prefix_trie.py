"""A trie of conversations: which openings are shared, by how many, and what sharing them saves.

The trie is built in bursts. At first all conversations hang under the root. They are kept in
containers, each a shard of the continuations under one head. Where one next turn leads to more than
a container may hold, it becomes a head of its own and its conversations move below it. The head
is put at the end of all that they have in common, so a long opening that thousands share costs one burst.
Then every container is sorted and swept into nodes by one task, and the heads, of which there is
one for many thousand turns at most, are swept in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import materialize

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SWEPT = ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in NODE) + ", ids array<binary>, sizes array<long>"


def turn_sequences(turns: DataFrame, conv_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, ``ids`` (a 128-bit digest of each turn's role and text) and ``sizes`` (bytes of text).

    Turns are sorted by ``order_col``, null first, equal ones by their digest. Null roles and texts are
    empty. Rows without a conversation are left out; repeated rows are turns each.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    turn = F.struct(
        F.col(order_col).alias("order"), F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"),
        F.octet_length(text).cast("long").alias("size"),
    )
    rows = turns.where(F.col(conv_col).isNotNull()).groupBy(F.col(conv_col).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return rows.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))


def _digest_of_members(members: DataFrame) -> DataFrame:
    """For each ``sequence``, the SHA-256 of its ascending, comma-joined ``conv_id``.

    Members are sorted over all tasks and joined to texts there, so that a sequence that a third of all
    conversations share is spread out; the digest then takes in its texts one after another.
    """
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.groupby("sequence", sort=False)["conv_id"].agg(first="min", text=lambda c: ",".join(map(str, c))).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for rows in batches:
            done = []
            for sequence, text in zip(rows["sequence"], rows["text"], strict=True):
                if sequence == last:
                    state.update(b"," + text.encode())
                else:
                    if last is not None:
                        done.append((last, state.hexdigest()))
                    last, state = sequence, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=["sequence", "ends_sha256"])
        if last is not None:
            yield pd.DataFrame([(last, state.hexdigest())], columns=["sequence", "ends_sha256"])

    texts = members.orderBy("sequence", "conv_id").mapInPandas(join, "sequence binary, first long, text string")
    return texts.repartition("sequence").sortWithinPartitions("sequence", "first").mapInPandas(digest, "sequence binary, ends_sha256 string")


def _common(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    differs = F.array_position(F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: ~p["a"].eqNullSafe(p["b"])), True)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def _burst(rows: DataFrame, limit: int) -> DataFrame:
    """``rows`` with the ``head`` they hang under, its ``top`` (how many turns lead there) and smallest conversation.

    Below a head, no next turn leads to more than ``limit`` turns.
    """
    least = rows.agg(F.min("conv_id")).first()[0]
    rows = rows.withColumns({"head": F.lit(b""), "top": F.lit(0), "head_conv": F.lit(least).cast("long")})
    following = F.get("ids", F.col("top"))
    while True:
        groups = rows.where(F.size("ids") > F.col("top")).groupBy("head", following.alias("next")).agg(
            F.sum(F.size("ids") - F.col("top")).alias("turns"), _common(F.min("ids"), F.max("ids")).alias("new_top"), F.min("conv_id").alias("new_conv"),
        )
        heavy = materialize(groups.where(F.col("turns") > limit).drop("turns"), "heads")
        if heavy.isEmpty():
            return rows
        moved = rows.withColumn("next", following).join(heavy, ["head", "next"], "left")
        new_head = F.unhex(F.md5(F.concat("head", "next")))
        rows = materialize(moved.select(
            *[c for c in rows.columns if c not in ("head", "top", "head_conv")],
            F.when(F.col("new_top").isNull(), F.col("head")).otherwise(new_head).alias("head"),
            F.coalesce("new_top", "top").alias("top"), F.coalesce("new_conv", "head_conv").alias("head_conv"),
        ), "burst")


class _Node:
    """An open node of a sweep, with the sums of what has been seen below it."""

    __slots__ = ("children", "conv", "convs", "ends", "leaves", "lower", "saved", "size")

    def __init__(self, size: int):
        self.size, self.conv, self.ends, self.lower = size, None, None, []
        self.convs = self.children = self.leaves = self.saved = 0

    def add(self, conv: int, convs: int, children: int, leaves: int, saved: int) -> None:
        self.conv = conv if self.conv is None else min(conv, self.conv)
        self.convs += convs
        self.children += children
        self.leaves += leaves
        self.saved += saved


def sweep(rows: pd.DataFrame, top: int) -> tuple[list[list], _Node]:
    """All nodes below depth ``top`` of the trie of ``rows``, and the open node at that depth above them.

    A row has the ``ids`` and ``sizes`` of its turns, and the sums of what is known to lie at or below the last
    of them. In sorted order a node's rows are neighbours: it is open from the first to the last of them.
    The nodes below ``top`` have no parent yet if they are children of the node there.
    """
    found: list[list] = []
    open_nodes, before = [_Node(0)], []

    def close() -> None:
        node = open_nodes.pop()
        leaves, saved = node.leaves if node.children else 1, node.saved + (node.convs - 1) * node.size
        for lower in node.lower:
            found[lower][2] = node.conv
        open_nodes[-1].lower.append(len(found))
        open_nodes[-1].add(node.conv, node.convs, 1, leaves, saved)
        found.append([node.conv, top + len(open_nodes), None, node.convs, node.children, leaves, saved, node.ends])

    paths = [list(ids[top:]) for ids in rows["ids"]]
    columns = [rows[c].tolist() for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")]
    for i in sorted(range(len(paths)), key=paths.__getitem__):
        path, shared = paths[i], 0
        while shared < min(len(path), len(before)) and path[shared] == before[shared]:
            shared += 1
        while len(open_nodes) > shared + 1:
            close()
        open_nodes += [_Node(size) for size in rows["sizes"].iat[i][top + shared:].tolist()]
        *sums, ends = (c[i] for c in columns)
        open_nodes[-1].add(*sums)
        open_nodes[-1].ends = ends or open_nodes[-1].ends
        before = path
    while len(open_nodes) > 1:
        close()
    return found, open_nodes[0]


def prefix_trie(sequences: DataFrame, limit: int = 50_000) -> DataFrame:
    """The trie of ``sequences`` (see :func:`turn_sequences`): a node for each distinct opening, the empty one included.

    A node's members are the conversations that start with its turns. ``conv_id`` is the smallest member and
    names the node together with ``depth``, the number of its turns; ``parent_conv_id`` is that of the node one
    turn shorter. ``n_convs`` counts members, ``n_children`` the nodes one turn longer and ``n_leaves`` those
    without children at or below the node. ``saved_tokens`` is what storing each shared turn once saves there: the
    bytes of its text for every member but one. ``ends_sha256`` digests the ids of the members that end at the node.

    A container holds about ``limit`` turns. One row holds a conversation's digests, 24 bytes for each turn.
    Without conversations there are no nodes.
    """
    sequence = F.unhex(F.md5(F.array_join(F.transform("ids", F.hex), "")))
    members = materialize(sequences.withColumn("sequence", sequence), "conversations")
    distinct = members.groupBy("sequence").agg(
        F.first("ids").alias("ids"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
    ).join(_digest_of_members(members.select("sequence", "conv_id")), "sequence").drop("sequence")
    zero = F.lit(0).cast("long")
    rows = _burst(materialize(distinct.withColumns({"n_children": zero, "n_leaves": zero, "saved_tokens": zero}), "sequences"), limit)

    heads = rows.groupBy("head").agg((F.sum(F.size("ids") - F.col("top")) / limit + 1).cast("int").alias("shards"))
    shard = F.pmod(F.xxhash64(F.get("ids", F.col("top"))), F.col("shards"))

    def sweep_container(rows: pd.DataFrame) -> pd.DataFrame:
        top = int(rows["top"].iat[0])
        nodes, head = sweep(rows, top)
        for lower in head.lower:
            nodes[lower][2] = rows["head_conv"].iat[0]
        done = pd.DataFrame([[*n, None, None] for n in nodes], columns=[*NODE, "ids", "sizes"], dtype=object)
        done.loc[len(done)] = [
            head.conv, top, None, head.convs, head.children, head.leaves, head.saved, head.ends, rows["ids"].iat[0][:top], rows["sizes"].iat[0][:top],
        ]
        return done

    def sweep_heads(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, root = sweep(rows, 0)
        for lower in root.lower:
            nodes[lower][2] = root.conv
        nodes.append([root.conv, 0, None, root.convs, root.children, root.leaves if root.children else 1, root.saved, root.ends])
        return pd.DataFrame([[*n, None, None] for n in nodes], columns=[*NODE, "ids", "sizes"], dtype=object)

    swept = materialize(rows.join(heads, "head").withColumn("shard", shard).groupBy("head", "shard").applyInPandas(sweep_container, SWEPT), "containers")
    upper = swept.where("ids is not null").groupBy().applyInPandas(sweep_heads, SWEPT)
    return swept.where("ids is null").unionAll(upper).select(*NODE[:-1], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
