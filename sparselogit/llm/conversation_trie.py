"""The tree of all turns with which conversations begin, and what sharing them saves.

Conversations become sequences of turn codes. Sorted sequences are dealt in ranges, so that
those with a common beginning meet, however many share it. Every range packs its sequences
into a double-array trie: BASE[node] + turn id is a child's place, and CHECK[place] names its
parent. Only the nodes on a range's first and last sequence can go on in another range; their
counts are merged over the whole table.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparselogit.llm.tables import column, list_rows, map_arrow, partitions_for, store

WORD = r"[^\x20\x09-\x0D]+"
CODE_BYTES = 16
# A task builds one trie for about this many turns, then starts the next.
SHARD_TURNS = 200_000
PIECE_BYTES = 1 << 18


class TurnTrie:
    """A double-array trie over distinct sequences of dense turn ids, sorted as `ids` and `bounds` say."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        self.ids, self.starts, self.lengths = ids, bounds[:-1], np.diff(bounds)
        parents, labels, first = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
        node = np.zeros(len(self.lengths), np.int64)
        for depth, active in self._levels():
            turn, parent = ids[self.starts[active] + depth], node[active]
            new = np.ones(len(active), bool)
            new[1:] = (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])
            node[active] = first + np.cumsum(new) - 1
            first += int(new.sum())
            parents.append(parent[new])
            labels.append(turn[new])
        self._pack(np.concatenate(parents), np.concatenate(labels))

    def _levels(self):
        """Each depth with the sequences that have a turn there."""
        active, depth = np.flatnonzero(self.lengths > 0), 0
        while len(active):
            yield depth, active
            depth += 1
            active = active[self.lengths[active] > depth]

    def _pack(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Give every node a place; entry k of the arguments describes node k + 1."""
        n = len(parents) + 1
        place, base = np.zeros(n, np.int64), np.zeros(n, np.int64)
        used = np.zeros(2 * n + (int(labels.max()) if n > 1 else 0) + 2, bool)
        used[0] = True
        top = 1
        families = np.bincount(parents, minlength=n)
        firsts = np.searchsorted(parents, np.arange(n))
        several = np.flatnonzero(families > 1)
        # Large families first, while there is room; each takes the first place where all its members fit.
        for k in several[np.argsort(-families[several], kind="stable")].tolist():
            own = labels[firsts[k]:firsts[k] + families[k]]
            apart = own - own.min()
            spots = np.append(np.flatnonzero(~used[:top]), top)
            if top + apart.max() >= len(used):
                used = np.append(used, np.zeros(len(used) + int(apart.max()), bool))
            block = max(1, 65_536 // len(own))
            for at in range(0, len(spots), block):
                fits = ~used[spots[at:at + block, None] + apart].any(axis=1)
                if fits.any():
                    spot = spots[at + int(fits.argmax())]
                    break
            used[spot + apart] = True
            place[firsts[k] + 1:firsts[k] + 1 + len(own)] = spot + apart
            base[k] = spot - own.min()
            top = max(top, int(spot + apart.max()) + 1)
        # Single children fill the gaps.
        alone = np.flatnonzero(families == 1)
        if len(used) - int(used.sum()) < len(alone):
            used = np.append(used, np.zeros(len(alone), bool))
        gaps = np.flatnonzero(~used)[:len(alone)]
        place[firsts[alone] + 1] = gaps
        base[alone] = gaps - labels[firsts[alone]]
        size = int(place.max()) + 1
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.base[place] = base
        self.check[place[1:]] = place[parents]

    def walk(self):
        """Follow all sequences at once: for every depth, the sequences that have a turn there and their nodes."""
        at = np.zeros(len(self.lengths), np.int64)
        for depth, active in self._levels():
            step = self.base[at[active]] + self.ids[self.starts[active] + depth]
            assert (self.check[step] == at[active]).all(), "a sequence left the trie"
            at[active] = step
            yield depth, active, step


def _node_keys(path: bytes) -> list[bytes]:
    """A key for every beginning of a sequence, the empty one included."""
    running, keys = hashlib.md5(), []
    keys.append(running.digest())
    for at in range(0, len(path), CODE_BYTES):
        running.update(path[at:at + CODE_BYTES])
        keys.append(running.digest())
    return keys


_NODE = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
         "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
         "node": pa.binary(), "parent": pa.binary(), "low": pa.binary(), "high": pa.binary(), "low_words": pa.list_(pa.int64())}
_NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string, node binary, parent binary, low binary, high binary, low_words array<long>")


def _trie_nodes(paths: list[bytes], words: np.ndarray, firsts: list[int], members: list[int], ends: list[str]):
    """All nodes of one range of sorted sequences, and a last row with the range's own borders.

    Nodes on the first and last sequence have a key, as another range may have them too; the
    children of such a node name it in `parent`.
    """
    bounds = np.concatenate([[0], np.cumsum([len(p) // CODE_BYTES for p in paths])]).astype(np.int64)
    _, ids = np.unique(np.frombuffer(b"".join(paths), f"V{CODE_BYTES}"), return_inverse=True)
    trie = TurnTrie(ids, bounds)
    size = len(trie.check)
    count, cost, depths = (np.zeros(size, np.int64) for _ in range(3))
    least = np.full(size, np.iinfo(np.int64).max)
    firsts, members = np.array(firsts, np.int64), np.array(members, np.int64)
    count[0], least[0] = members.sum(), firsts.min()
    last_node = np.zeros(len(paths), np.int64)
    levels, keys = [np.zeros(1, np.int64)], {0: _node_keys(b"")[0]}
    edges = {i: _node_keys(paths[i]) for i in {0, len(paths) - 1}}
    for depth, active, nodes in trie.walk():
        np.add.at(count, nodes, members[active])
        np.minimum.at(least, nodes, firsts[active])
        cost[nodes], depths[nodes], last_node[active] = words[trie.starts[active] + depth], depth + 1, nodes
        levels.append(np.unique(nodes))
        for i, own in edges.items():
            if trie.lengths[i] > depth:
                keys[int(nodes[np.searchsorted(active, i)])] = own[depth + 1]
    children, leaves = np.zeros(size, np.int64), np.zeros(size, np.int64)
    saved = (count - 1) * cost
    for nodes in levels[:0:-1]:
        leaves[nodes] += children[nodes] == 0
        for sums, own in ((children, 1), (leaves, leaves[nodes]), (saved, saved[nodes])):
            np.add.at(sums, trie.check[nodes], own)
    leaves[0] += children[0] == 0
    digests = np.full(size, None, object)
    digests[last_node] = ends
    found = np.concatenate(levels)
    parents = trie.check[found]
    key_of = [keys.get(x) for x in found.tolist()]
    parent_keys = [keys.get(x) for x in parents.tolist()]
    inner = np.array([k is not None for k in parent_keys])
    inner[0] = True
    rows = [least[found], depths[found], pa.array(least[parents], mask=inner), count[found], children[found], leaves[found],
            saved[found], digests[found], key_of, parent_keys, *[[None] * len(found)] * 3]
    yield pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(rows, _NODE.values())], list(_NODE))
    border = [*[None] * 10, paths[0], paths[-1], words[:bounds[1]].tolist()]
    yield pa.record_batch([pa.array([x], t) for x, t in zip(border, _NODE.values())], list(_NODE))


def _join_members(batches):
    """Rows sorted by path and conv_id: runs of equal paths as one row with their ids joined by commas."""
    names = ["path", "words", "first", "n", "ids"]
    types = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
    held, held_bytes = None, 0
    for batch in batches:
        done = []
        for path, words, conv in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "conv_id"))):
            if held is None or path != held[0] or held_bytes > PIECE_BYTES:
                if held:
                    done.append(held)
                held, held_bytes = [path, words, conv, 0, []], 0
            held[3] += 1
            held[4].append(str(conv))
            held_bytes += len(held[4][-1]) + 1
        if done:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*[[*x[:4], ",".join(x[4])] for x in done]), types)], names)
    if held:
        yield pa.record_batch([pa.array([x], t) for x, t in zip([*held[:4], ",".join(held[4])], types)], names)


def _build_tries(shard_turns: int):
    def run(batches):
        paths, words, firsts, members, ends = [], [], [], [], []
        running, turns = None, 0
        for batch in batches:
            flat, bounds = list_rows(batch.column("words"))
            for i, (path, first, n, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("path", "first", "n", "ids")))):
                if paths and path == paths[-1]:
                    members[-1] += n
                    running.update(f",{ids}".encode())
                    continue
                if paths:
                    ends.append(running.hexdigest())
                if turns >= shard_turns:
                    yield from _trie_nodes(paths, np.concatenate(words), firsts, members, ends)
                    paths, words, firsts, members, ends, turns = [], [], [], [], [], 0
                running = hashlib.sha256(ids.encode())
                paths.append(path)
                words.append(flat[bounds[i]:bounds[i + 1]].astype(np.int64))
                firsts.append(first)
                members.append(n)
                turns += 1 + len(words[-1])
        if paths:
            ends.append(running.hexdigest())
            yield from _trie_nodes(paths, np.concatenate(words), firsts, members, ends)
    return run


def _counted_twice(batches):
    """For every pair of neighbouring ranges, what both of them counted: changes to the sums of shared nodes."""
    for batch in batches:
        for before, path, words in zip(*(batch.column(c).to_pylist() for c in ("before", "low", "low_words"))):
            n = min(len(before), len(path)) // CODE_BYTES
            a, b = (np.frombuffer(x, f"V{CODE_BYTES}", n) for x in (before, path))
            shared = n if (a == b).all() else int((a != b).argmax())
            # A range whose last sequence ends where the next range goes on took its end for a leaf.
            leaf = shared == len(before) // CODE_BYTES
            below = np.cumsum(words[:shared][::-1])[::-1].astype(np.int64)  # of the turns from each one on
            saved = np.append(below[:1], below) if shared else np.zeros(1, np.int64)
            yield pa.record_batch({
                "node": pa.array(_node_keys(path)[:shared + 1], pa.binary()),
                "n_children": pa.array([-1] * shared + [0], pa.int64()),
                "n_leaves": pa.array([-int(leaf)] * (shared + 1), pa.int64()), "saved_tokens": pa.array(saved)})


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                       turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                       shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct beginning of a conversation, from the empty one (depth 0).

    Columns: conv_id (the smallest conversation that begins so), depth (turns),
    parent_conv_id (the same for the beginning without its last turn), n_convs, n_children,
    n_leaves (longest beginnings below it, itself if nothing follows), saved_tokens (words that
    need no second pass if every shared turn of it and below is read once) and ends_sha256 (of
    the sorted, comma-joined ids of the conversations that end there).

    Turns are taken by `turn_col`, nulls first, ties by a digest of role and text. Null roles
    and texts are empty. `conversations` has ids in its first column; those without turns
    count as empty conversations. Rows without an id are left out, and extra columns are
    ignored. No rows give no nodes. A conversation must fit into a task's memory with 40 bytes
    a turn; how many conversations share a beginning, or are equal, doesn't matter.
    """
    role, text = (F.coalesce(column(turns, c).cast("string"), F.lit("")) for c in (role_col, text_col))
    code = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256),
                       1, 2 * CODE_BYTES)
    rows = turns.select(column(turns, conv_col).cast("long").alias("conv_id"), F.struct(
        column(turns, turn_col).cast("long").alias("turn"), code.alias("code"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(
            column(conversations, conversations.columns[0]).cast("long").alias("conv_id"),
            F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    said = F.sort_array(F.collect_list("said"))
    sequences = store(rows.filter("conv_id is not null").groupBy("conv_id").agg(said.alias("said")).select(
        "conv_id", F.unhex(F.array_join("said.code", "")).alias("path"), F.col("said.words").alias("words")), "turn-sequences")
    parts = partitions_for(turns)
    distinct = store(map_arrow(
        sequences.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id"),
        _join_members, "path binary, words array<long>, first long, n long, ids string"), "distinct-sequences")
    made = store(map_arrow(distinct.repartitionByRange(parts, "path").sortWithinPartitions("path", "first"),
                           _build_tries(shard_turns), _NODE_SCHEMA), "trie-nodes")
    nodes = made.filter("low is null").drop("low", "high", "low_words")
    # One row for each range of sequences.
    borders = made.filter("low is not null").select(
        "low", "low_words", F.lag("high").over(Window.orderBy("low")).alias("before")).filter("before is not null")
    changes = map_arrow(borders, _counted_twice, "node binary, n_children long, n_leaves long, saved_tokens long")
    merged = store(nodes.filter("node is not null").unionByName(changes, allowMissingColumns=True).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256")), "shared-nodes")
    shared = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.filter("node is null and parent is not null").drop("node", "parent_conv_id") \
        .unionByName(merged.drop("node")).join(shared, "parent", "left")
    none = hashlib.sha256(b"").hexdigest()
    return nodes.filter("node is null and parent is null").drop("node").unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
