"""Trie of the beginnings that rebuilt conversations share.

A rebuilt conversation starts with the first turns of another one, its base, and goes on with its
own. The hash of a sequence of turns is a pair (power, value); two sequences in a row have the
product of their pairs. So the hash of each prefix of a rebuilt conversation is combined from its
base's head and its own suffix, and the rebuilt text never exists.

Turns are ranged and sorted by conversation. As products can be grouped freely, a conversation
may lie in many ranges: each range reports the product of its last conversations (their first turns
one by one, the rest as one pair), and these reports, one for each range, give every range its start.

Prefixes of equal length and hash are one node. To prove it, every prefix keeps a reference to its
last turn's content. If all members of every node agree in it, they agree in all turns before
too, one node after the other. If not, hashing starts again with another multiplier.

A node is named by its smallest member and its depth, so the nodes that one conversation names lie
on one path, which leaves the path of a smaller conversation at one point. Sums over subtrees are
running sums along paths, to which each path adds its total once for every path above it. These are
no more than its turns.

Defined cases: null roles and texts are empty; equal turns go by role, then by the text's first
characters, then by a hash; rows without conv_id belong to no conversation and are left out; an
empty table has no nodes.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.staging import staged

MODULUS = (1 << 127) - 1
#: Turns that a conversation takes from its base at most.
MOST_HEAD = 8
ROWS = 1 << 13
#: Depths summed in one window of a path.
STRETCH = 1 << 12


class Run(NamedTuple):
    """Turns in a row: their number, the first ones as (content reference, bytes), the product of the others."""

    n: int = 0
    first: tuple = ()
    power: int = 1
    value: int = 0

    def then(self, other: Run, multiplier: int) -> Run:
        room = MOST_HEAD - len(self.first)
        power, value = self.power, self.value
        for reference, _ in other.first[room:]:
            power, value = power * multiplier % MODULUS, (value * multiplier + reference) % MODULUS
        return Run(self.n + other.n, self.first + tuple(map(tuple, other.first[:room])), power * other.power % MODULUS, (value * other.power + other.value) % MODULUS)


def _sorted_turns(conversations: DataFrame, head_turns: Column) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    conv = F.col("conv_id").cast("long")
    base = conv - conv % 5
    turns = conversations.where("conv_id IS NOT NULL").select(
        base.alias("base"), (base != conv).alias("derived"), conv.alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 32).alias("start"),
        F.unhex(F.substring(content, 1, 32)).alias("reference"), F.octet_length(text).cast("long").alias("n_bytes"), head_turns.cast("int").alias("head"))
    order = ["base", "derived", "conv_id", F.asc_nulls_first("turn"), "role", "start", "reference"]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).select("base", "conv_id", "head", "reference", "n_bytes")


def _ranges(turns: DataFrame, multiplier: int) -> DataFrame:
    """Turns with their range and place, and after each range's last turn one row with its report."""
    names = ["part", "place", "base", "conv_id", "head", "reference", "n_bytes", "report"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, base, runs = TaskContext.get().partitionId(), 0, None, {}
        for batch in batches:
            n = len(batch)
            for own_base, conv, reference, size in zip(*(batch.column(c).to_pylist() for c in ("base", "conv_id", "reference", "n_bytes"))):
                if own_base != base:
                    base, runs = own_base, {}
                elif conv not in runs:  # of a block's conversations only the base and the last one matter later
                    runs = {c: run for c, run in runs.items() if c == base}
                turn = Run(1, ((int.from_bytes(reference), size),))
                runs[conv] = runs.get(conv, Run()).then(turn, multiplier)
            yield pa.RecordBatch.from_arrays([pa.array([part] * n, kinds[0]), pa.array(range(place, place + n), kinds[1]),
                                              *batch.columns, pa.nulls(n, kinds[7])], names)
            place += n
        if place:
            row = [part, place, base, None, None, None, None, json.dumps([[c, *run] for c, run in runs.items()])]
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names)

    return turns.mapInArrow(scan, "part int, place long, base long, conv_id long, head int, reference binary, n_bytes long, report string")


def _starts(reports: list[tuple[int, int, str]], multiplier: int) -> dict[int, dict[int, Run]]:
    """What each range has to know of the ranges before it: its first conversation so far, and that one's base."""
    starts, known = {}, {}
    for part, base, report in sorted(reports):
        starts[part] = known
        new = {conv: known.get(conv, Run()).then(Run(n, tuple(first), power, value), multiplier) for conv, n, first, power, value in json.loads(report)}
        known = ({base: known[base]} if base in known else {}) | new
    return starts


def _rebuild(rows: Iterator[tuple], starts: dict[int, dict[int, Run]], multiplier: int) -> Iterator[tuple]:
    """(conv_id, depth, hash, content reference of the last turn, its bytes) of each prefix of each rebuilt conversation."""
    part = base = conv = None
    heads: list[tuple] = []
    seen = skipped = depth = value = 0
    for own_part, own_base, own, head, reference, size in rows:
        known = starts[own_part] if own_part != part else {}
        if own_part != part or own_base != base:
            part, base, conv = own_part, own_base, None
            heads = list(known[base].first) if base in known else []
        if own != conv:
            conv, before = own, known.get(own, Run())
            taken = [] if own == base else heads[:head]
            seen, skipped, depth, value = before.n, 0 if own == base else head, 0, 0
            if not seen:
                yield conv, 0, 0, 0, 0
            for taken_reference, taken_size in taken:
                depth, value = depth + 1, (value * multiplier + taken_reference) % MODULUS
                if not seen:
                    yield conv, depth, value, taken_reference, taken_size
            for own_reference, _ in before.first[skipped:]:
                value = (value * multiplier + own_reference) % MODULUS
            value = (value * before.power + before.value) % MODULUS
            depth += max(0, seen - skipped)
        seen += 1
        turn = int.from_bytes(reference), size
        if own == base and len(heads) < MOST_HEAD:
            heads.append(turn)
        if seen > skipped:
            depth, value = depth + 1, (value * multiplier + turn[0]) % MODULUS
            yield conv, depth, value, *turn


def _prefixes(ranges: DataFrame, multiplier: int) -> DataFrame:
    starts = _starts([tuple(r) for r in ranges.where("report IS NOT NULL").select("part", "base", "report").collect()], multiplier)  # one for each range

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(held: list[tuple]) -> pa.RecordBatch:
            conv, depth, value, reference, size = zip(*held)
            as_bytes = lambda numbers: pa.array([x.to_bytes(16) for x in numbers], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), as_bytes(value), as_bytes(reference), pa.array(size, pa.int64())],
                                              ["conv_id", "depth", "hash", "reference", "n_bytes"])

        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        held = []
        for prefix in _rebuild(rows, starts, multiplier):
            held.append(prefix)
            if len(held) == ROWS:
                yield batch_of(held)
                held = []
        if held:
            yield batch_of(held)

    turns = ranges.where("report IS NULL").repartition("part").sortWithinPartitions("part", "place")
    return turns.select("part", "base", "conv_id", "head", "reference", "n_bytes").mapInArrow(scan, "conv_id long, depth long, hash binary, reference binary, n_bytes long")


def _verified(conversations: DataFrame, head_turns: Column) -> tuple[DataFrame, DataFrame]:
    """Prefixes of all rebuilt conversations, and their nodes, whose members hold equal turns."""
    turns = _sorted_turns(conversations, head_turns)
    for attempt in range(8):
        multiplier = int.from_bytes(hashlib.sha256(f"turns {attempt}".encode()).digest()[:15])
        prefixes = staged(_prefixes(staged(_ranges(turns, multiplier), "turns"), multiplier), "prefixes")
        nodes = staged(prefixes.groupBy("depth", "hash").agg(
            F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
            (F.min("reference") == F.max("reference")).alias("equal")), "nodes")
        if nodes.where("NOT equal").isEmpty():
            return prefixes, nodes
    raise RuntimeError("prefixes with different turns had equal hashes under every multiplier")


# --- Members that end at a node -----------------------------------------------------------


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conv_ids, in order, that end at each node (owner, depth).

    Ids are joined range by range; only the pieces, each as long as a batch, meet in one task,
    because the digest can't be split. They stream through it one at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: dict[tuple, list[int]] = {}
            for owner, depth, conv in zip(*(c.to_pylist() for c in batch.columns)):
                pieces.setdefault((owner, depth), []).append(conv)
            rows = [(*node, convs[0], ",".join(map(str, convs))) for node, convs in pieces.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["owner", "depth", "conv_id", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for owner, depth, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if (owner, depth) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (owner, depth), hashlib.sha256()
                state.update(piece.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["owner", "depth", "digest"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, state.hexdigest())], ["owner", "depth", "digest"])

    order = ["owner", "depth", "conv_id"]
    pieces = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "owner long, depth long, conv_id long, piece string")
    dealt = pieces.repartition("owner", "depth").sortWithinPartitions(*order)
    return dealt.select("owner", "depth", "piece").mapInArrow(digest, "owner long, depth long, digest string")


# --- Paths --------------------------------------------------------------------------------


def _node_parts(frame: DataFrame, owner: str, depth: str, **values: str) -> DataFrame:
    """Rows that add to the node (owner, depth)."""
    kinds = {"n_convs": "long", "saved": "long", "kids": "long", "parent": "long", "leaves": "long", "digest": "string"}
    return frame.selectExpr(f"{owner} AS owner", f"{depth} AS depth", *[f"CAST({values.get(c, 'NULL')} AS {kind}) AS {c}" for c, kind in kinds.items()])


def _summed(parts: list[DataFrame]) -> DataFrame:
    """One row for each node; what is added to it comes together in one shuffle."""
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    total = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_convs", "saved", "kids", "leaves")]
    return rows.groupBy("owner", "depth").agg(*total, F.max("parent").alias("parent"), F.max("digest").alias("digest"))


def _from_below(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """Sums of the columns over each node and the deeper ones of its path.

    Long paths are cut into stretches, which are summed on their own and then put together.
    """
    cut = nodes.withColumn("stretch", F.call_function("div", "depth", F.lit(STRETCH)))
    later = Window.partitionBy("owner").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy("owner", "stretch").agg(*[F.sum(c).alias(c) for c in columns])
    below = totals.select("owner", "stretch", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_below") for c in columns])
    within = Window.partitionBy("owner", "stretch").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    summed = cut.withColumns({c: F.sum(c).over(within) for c in columns}).join(below, ["owner", "stretch"])
    return summed.withColumns({c: F.col(c) + F.col(f"{c}_below") for c in columns})


def conversation_trie(conversations: DataFrame, head_turns: Column | None = None) -> DataFrame:
    """One row for each distinct beginning of the rebuilt conversations.

    Conversation c takes the first ``head_turns`` (0 to 8, by default from a hash of its id) turns of conversation c - c % 5
    and its own turns after as many. Columns: conv_id (smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (bytes that the subtree's members needn't repeat),
    ends_sha256 (digest of the members that end here).
    """
    if head_turns is None:
        head_turns = F.crc32(F.col("conv_id").cast("string")) % (MOST_HEAD + 1)
    prefixes, nodes = _verified(conversations, head_turns)
    named = prefixes.select("conv_id", "depth", "hash").join(nodes.select("depth", "hash", "owner"), ["depth", "hash"])
    # How far each conversation goes along each path.
    steps = staged(named.groupBy("conv_id", "owner").agg(F.max("depth").alias("last")), "trie-steps")
    step = F.struct("owner", "last")
    routes = steps.groupBy("conv_id").agg(F.max(step).alias("end"), F.max(F.when(F.col("owner") < F.col("conv_id"), step)).alias("origin"))
    paths = routes.where("end.owner = conv_id")
    branches = paths.where("origin IS NOT NULL")
    known = staged(_summed([
        _node_parts(nodes, "owner", "depth", n_convs="n_convs", saved="(n_convs - 1) * n_bytes", kids="1"),
        _node_parts(paths, "conv_id", "end.last", kids="-1"),  # a path's last node has no next one
        _node_parts(branches, "origin.owner", "origin.last", kids="1"),
        _node_parts(branches, "conv_id", "origin.last + 1", parent="origin.owner"),
        _node_parts(_end_digests(routes.selectExpr("end.owner AS owner", "end.last AS depth", "conv_id")), "owner", "depth", digest="digest"),
    ]).withColumn("leaves", (F.col("kids") == 0).cast("long")), "trie-nodes")
    totals = known.groupBy(F.col("owner").alias("conv_id")).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    above = steps.where("owner < conv_id").join(totals, "conv_id")
    whole = _summed([known, _node_parts(above, "owner", "last", saved="saved", leaves="leaves")])
    parent = F.when(F.col("depth") > 0, F.coalesce("parent", "owner"))
    return _from_below(whole, ["saved", "leaves"]).select(
        F.col("owner").alias("conv_id"), "depth", parent.alias("parent_conv_id"), "n_convs", F.col("kids").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
