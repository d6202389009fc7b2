"""The prefix trie of a conversation table, from vertical bitmaps.

Conversations that open with the same turns share a node per shared turn, so
the trie shows what a model has to read only once. Blocks of conversations are
indexed by (position, turn): one bitset per entry marks the conversations that
have it. A depth-first search intersects a node's bitset with the entries of
the next position, which gives the children, their sizes and the conversations
that end there. Nodes of different blocks are the same node when the digest of
their whole prefix is.

Sums over subtrees need no walk over the whole trie: every node is owned by the
block with its smallest conversation. That block also has the node's ancestors
and adds it to them; the blocks' shares are added up per node.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.workspace import checkpointed

#: Words as runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Conversations in a block, which is the length of a bitset, and turns after which a block is closed earlier.
BLOCK_CONVERSATIONS, BLOCK_TURNS = 4096, 40_000
#: Turns that a task should get.
TASK_TURNS = 400_000

LOCAL_NODES = "block long, place int, parent int, node binary, depth long, words long, low long, convs long, ended long, ends binary"
SHARES = (
    "node binary, block long, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary"
)
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def members(bits: int) -> Iterator[int]:
    """Places of the set bits, ascending."""
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


class Block:
    """Bitsets of some conversations, which are added in ascending order of their ids."""

    def __init__(self):
        self.ids: list[int] = []
        self.turns: list[list[bytes]] = []
        self.holders: dict[tuple[int, bytes], int] = defaultdict(int)
        self.ended: dict[int, int] = defaultdict(int)
        self.words: dict[bytes, int] = {}
        self.size = 0

    def open(self, conv_id: int) -> None:
        self.close()
        self.ids.append(conv_id)
        self.turns.append([])

    def add(self, turn: bytes, words: int) -> None:
        self.holders[len(self.turns[-1]), turn] |= 1 << (len(self.ids) - 1)
        self.turns[-1].append(turn)
        self.words[turn] = words
        self.size += 1

    def close(self) -> None:
        """Note where the last conversation ends."""
        if self.ids:
            self.ended[len(self.turns[-1])] |= 1 << (len(self.ids) - 1)

    def nodes(self) -> pd.DataFrame:
        """The block's own trie, parents before children."""
        self.close()
        rows = []
        waiting = [(0, -1, b"", 0, (1 << len(self.ids)) - 1)]
        while waiting:
            depth, parent, node, words, bits = waiting.pop()
            ends = bits & self.ended[depth]
            listed = ",".join([str(self.ids[i]) for i in members(ends)]).encode() if ends else None
            low = self.ids[(bits & -bits).bit_length() - 1]
            place = len(rows)
            rows.append((self.ids[0], place, parent, node, depth, words, low, bits.bit_count(), ends.bit_count(), listed))
            left = bits & ~ends
            while left:
                turn = self.turns[(left & -left).bit_length() - 1][depth]
                child = left & self.holders[depth, turn]
                waiting.append((depth + 1, place, hashlib.blake2b(node + turn, digest_size=16).digest(), self.words[turn], child))
                left &= ~child
        return pd.DataFrame(rows, columns=columns(LOCAL_NODES))


def block_tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tries of consecutive blocks of conversations; rows come sorted by conversation and turn."""
    block = Block()
    for batch in batches:
        for conv_id, turn, words in zip(batch["conv_id"].tolist(), batch["turn_key"].tolist(), batch["words"].tolist(), strict=True):
            if not block.ids or block.ids[-1] != conv_id:
                if len(block.ids) >= BLOCK_CONVERSATIONS or block.size >= BLOCK_TURNS:
                    yield block.nodes()
                    block = Block()
                block.open(conv_id)
            if turn is not None:
                block.add(turn, words)
    if block.ids:
        yield block.nodes()


def subtree_shares(rows: pd.DataFrame) -> pd.DataFrame:
    """What the nodes that a block owns add to themselves and their ancestors."""
    rows = rows.sort_values("place", ignore_index=True)
    owned = rows["low"] == rows["conv_id"]
    parent = rows["parent"].tolist()
    leaves = (owned & (rows["all_ended"] == rows["n_convs"])).astype(int).tolist()
    saved = (owned * (rows["n_convs"] - 1) * rows["words"]).tolist()
    children = [0] * len(rows)
    for place in range(len(rows) - 1, 0, -1):
        leaves[parent[place]] += leaves[place]
        saved[parent[place]] += saved[place]
        children[parent[place]] += int(owned[place])
    above = rows["conv_id"].reindex(rows["parent"]).astype("Int64").to_numpy(dtype=object, na_value=None)
    rows = rows.assign(parent_conv_id=pd.array(above, "Int64"), n_children=children, n_leaves=leaves, saved_tokens=saved)
    return rows[columns(SHARES)]


def add_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per node from its blocks' shares, which come sorted by node and block.

    Lists of ended conversations are hashed piece by piece and never held whole.
    """
    node, total, digest, listed = None, [], hashlib.sha256(), False

    def row() -> tuple:
        return (*total, digest.hexdigest())

    for batch in batches:
        done = []
        for own, _, *values, ends in batch.astype({"parent_conv_id": object}).itertuples(index=False, name=None):
            if own != node:
                if node is not None:
                    done.append(row())
                node, total, digest, listed = own, values, hashlib.sha256(), False
            else:
                for i in (4, 5, 6):
                    total[i] += values[i]
            if ends is not None:
                digest.update(b"," * listed + ends)
                listed = True
        yield node_rows(done)
    if node is not None:
        yield node_rows([row()])


def node_rows(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=columns(NODES))
    above = [None if pd.isna(p) else int(p) for p in found["parent_conv_id"]]
    return found.assign(parent_conv_id=pd.array(above, "Int64"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns(conv_id, turn, role, text)``.

    A node of depth d is a sequence of d turns (role and text) with which some
    conversation starts; depth 0 is the root. Columns: ``conv_id`` (the smallest
    conversation that starts so; with ``depth`` it names the node), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes in the subtree, itself included), ``saved_tokens`` (words that need
    not be read again because conversations share the subtree's nodes) and
    ``ends_sha256`` (SHA-256 of the ids of the conversations that end here,
    ascending, joined by commas).

    Turns are ordered by ``turn``, nulls first, equal ones by a digest of role
    and text; all repeated rows count. Null roles and texts are empty ones. ``conversations``
    may name further ``conv_id`` values, without turns. Rows without ``conv_id``
    are left out, other columns are not read, and without rows there are no
    nodes. One conversation stays in one task.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    words = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
    rows = turns.select(F.col("conv_id").cast("long"), "turn", key.alias("turn_key"), words.alias("words"))
    if conversations is not None:
        bare = conversations.select(F.col("conv_id").cast("long"), F.lit(None).alias("turn"), F.lit(None).alias("turn_key"), F.lit(0).alias("words"))
        rows = rows.unionAll(bare.distinct())
    rows = rows.where("conv_id IS NOT NULL")
    tasks = max(1, -(-rows.count() // TASK_TURNS), turns.sparkSession.sparkContext.defaultParallelism)
    dealt = rows.repartitionByRange(tasks, "conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), F.col("turn_key").asc_nulls_first())
    local = checkpointed(dealt.select("conv_id", "turn_key", "words").mapInPandas(block_tries, LOCAL_NODES))

    known = local.groupBy("node").agg(F.min("low").alias("conv_id"), F.sum("convs").alias("n_convs"), F.sum("ended").alias("all_ended"))
    shares = local.join(known, "node").groupBy("block").applyInPandas(subtree_shares, SHARES)
    return shares.repartition("node").sortWithinPartitions("node", "block").mapInPandas(add_shares, NODES)
