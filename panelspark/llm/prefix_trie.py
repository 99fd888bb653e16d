"""The trie of shared conversation beginnings, built by cutting its depth in halves.

A trie of height h is cut at half depth, as in a van Emde Boas layout: what lies
above the cut is one trie of height h / 2, and every beginning that reaches the
cut leads into another one below it. All tries of one height are worked on at
once, so the number of passes grows with the logarithm of the longest
conversation, and no pass needs more than two halves of it together.

Going down, each beginning that reaches a cut gets its name from the trie it lies
in and the turns up to the cut. Going back up, what the lower tries sum up to is
grafted onto the beginnings they hang from.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.storage import saved
from panelspark.operators.relational import assign_ids

# Leading characters of a text that order turns with the same number; a digest of the whole text follows.
TIE_CHARS = 64
# Ids that one row of a digest's input holds at most.
LIST_IDS = 4096


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, at (from 1 within the conversation), name (digest of role and text) and chars of every turn.

    Turns are ordered by their number, NULL first, then by role and text. They
    are numbered over sorted ranges, so one conversation may hold any share of them.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    name = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("_role"),
        F.substring(text, 1, TIE_CHARS).alias("_begin"),
        name.alias("name"),
        F.length(text).cast("long").alias("chars"),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), F.substring("_role", 1, TIE_CHARS), "_begin", "name"]
    numbered = saved(assign_ids(rows, [F.col(c) if isinstance(c, str) else c for c in order], 1, "_n").drop("turn", "_role", "_begin"), "turns")
    first = numbered.groupBy("conv_id").agg(F.min("_n").alias("_first"), F.count("*").alias("turns"))
    return numbered.join(first, "conv_id").select("conv_id", "turns", (F.col("_n") - F.col("_first") + 1).alias("at"), "name", "chars")


def _halves(rows: DataFrame, value: str, height: int, join: Column) -> list[DataFrame]:
    """conv_id, block and value of the stretches of 1, 2, 4 .. height / 2 turns; ``join`` makes one of ``_left`` and ``_right``."""
    levels = [rows.select("conv_id", (F.col("at") - 1).alias("block"), value)]
    for _ in range(height.bit_length() - 2):
        # Two rows meet here at most.
        side = F.col("block") % 2
        pair = levels[-1].groupBy("conv_id", F.floor(F.col("block") / 2).alias("block"))
        pair = pair.agg(F.max(F.when(side == 0, F.col(value))).alias("_left"), F.max(F.when(side == 1, F.col(value))).alias("_right"))
        levels.append(saved(pair.select("conv_id", "block", join.alias(value)), "stretches"))
    return levels


def beginnings(rows: DataFrame, lengths: DataFrame, height: int) -> DataFrame:
    """conv_id, depth (0 to the number of turns) and name of all beginnings; equal beginnings of conversations have equal names.

    ``height`` is a power of two above the longest conversation's length.
    """
    # A stretch without its second half ends the conversation, and no name is taken from it.
    stretches = _halves(rows, "name", height, F.unhex(F.sha2(F.concat("_left", "_right"), 256)))
    found = lengths.select("conv_id", "turns", F.lit(0).cast("long").alias("block"), F.lit(b"").alias("trie"))
    half = height
    for stretch in reversed(stretches):
        half //= 2
        upper = stretch.where("block % 2 = 0").select("conv_id", F.floor(F.col("block") / 2).alias("block"), F.col("name").alias("_upper"))
        cut = found.join(upper, ["conv_id", "block"], "left")
        # The trie above the cut keeps its name; one below begins where the conversation goes on that far.
        above = F.struct((2 * F.col("block")).alias("block"), F.col("trie").alias("trie"))
        below = F.struct((2 * F.col("block") + 1).alias("block"), F.unhex(F.sha2(F.concat("trie", "_upper"), 256)).alias("trie"))
        reached = F.col("turns") >= (2 * F.col("block") + 1) * half
        found = saved(cut.select("conv_id", "turns", F.inline(F.when(reached, F.array(above, below)).otherwise(F.array(above)))), "tries")
    return found.select("conv_id", F.col("block").alias("depth"), F.col("trie").alias("name"))


def sums_to_the_end(rows: DataFrame, sums: list[str], height: int) -> DataFrame:
    """conv_id, at and, for each of ``sums``, its total from that turn to the conversation's last one."""
    total = F.struct(*(F.col(c).cast("long").alias(c) for c in sums))
    zero = F.struct(*(F.lit(0).cast("long").alias(c) for c in sums))
    add = lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in sums))
    rows = rows.select("conv_id", "at", total.alias("total"))
    stretches = _halves(rows, "total", height, add(F.coalesce("_left", zero), F.coalesce("_right", zero)))
    # after: what follows behind the stretch.
    found = rows.select("conv_id", F.lit(0).cast("long").alias("block"), zero.alias("after")).distinct()
    for stretch in reversed(stretches):
        parent = F.floor(F.col("block") / 2)
        lower = stretch.where("block % 2 = 1").select("conv_id", parent.alias("block"), F.col("total").alias("_lower"))
        upper = F.struct((2 * F.col("block")).alias("block"), add(F.col("after"), F.coalesce("_lower", zero)).alias("after"))
        below = F.struct((2 * F.col("block") + 1).alias("block"), F.col("after").alias("after"))
        halves = F.when(F.col("_lower").isNotNull(), F.array(upper, below)).otherwise(F.array(upper))
        found = saved(found.join(lower, ["conv_id", "block"], "left").select("conv_id", F.inline(halves)), "grafts")
    own = stretches[0].join(found, ["conv_id", "block"])
    return own.select("conv_id", (F.col("block") + 1).alias("at"), *(add(F.col("total"), F.col("after"))[c].alias(c) for c in sums))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node to comma-separated texts of at most LIST_IDS ids."""
    node, ids = None, []
    for batch in chain(batches, [None]):
        rows = []
        for conv, depth, end in zip(*(c.to_pylist() for c in batch.columns)) if batch is not None else [(None, None, None)]:
            if (conv, depth) != node or len(ids) == LIST_IDS:
                if ids:
                    rows.append((*node, ids[0], ",".join(map(str, ids))))
                node, ids = (conv, depth), []
            ids.append(end)
        yield _table(rows, ["conv_id", "depth", "first", "ids"], [pa.int64(), pa.int64(), pa.int64(), pa.string()])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's pieces, which come in order, joined by commas."""
    node, state = None, None
    for batch in chain(batches, [None]):
        rows = []
        for conv, depth, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))) if batch is not None else [(None, None, "")]:
            if (conv, depth) == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                rows.append((*node, state.hexdigest()))
            node, state = (conv, depth), sha256(ids.encode())
        yield _table(rows, ["conv_id", "depth", "ends_sha256"], [pa.int64(), pa.int64(), pa.string()])


def _table(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all beginnings of ``turns`` (conv_id, turn, role, text), one row for each different one.

    conv_id is the smallest conversation that begins like this and depth the
    number of turns, so the two name a node; depth 0 is the root. parent_conv_id
    names the node one turn shorter. n_convs counts the conversations that begin
    like this, n_children the different next turns, n_leaves the childless nodes
    at or below it. saved_tokens sums, at and below the node, the code points of
    each node's last text once for every conversation but the first: what
    sharing saves. ends_sha256 is the digest of the sorted, comma-joined ids of
    the conversations that end here.

    NULL roles and texts count as empty, and rows without a conv_id are left
    out. Repeated rows are turns of their own. ``conversations`` (conv_id) may
    name conversations without turns, which belong to the root. Without any
    conversation the result is empty.
    """
    rows = saved(numbered_turns(turns), "numbered-turns")
    lengths = rows.groupBy("conv_id").agg(F.max("turns").alias("turns"))
    if conversations is not None:
        others = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        lengths = lengths.union(others.join(lengths, "conv_id", "left_anti").select("conv_id", F.lit(0).cast("long")))
    lengths = saved(lengths, "lengths")
    longest = lengths.agg(F.coalesce(F.max("turns"), F.lit(0))).first()[0]
    height = 1 << max(1, longest.bit_length())
    names = beginnings(rows, lengths, height)

    chars = rows.select("conv_id", F.col("at").alias("depth"), "chars")
    paths = saved(names.join(chars, ["conv_id", "depth"], "left"), "beginnings")
    nodes = paths.groupBy("depth", "name").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"))
    nodes = saved(nodes, "nodes")
    # A node's first conversation also passes its parent. Many nodes may share a parent; Spark splits that side of the join.
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("above"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["conv_id", "depth"], "left").join(parents, ["depth", "above"], "left").drop("above")
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children.where("conv_id IS NOT NULL"), ["conv_id", "depth"], "left").fillna(0, "n_children")
    nodes = saved(nodes, "children")

    # Each node's own share lies on the way of its first conversation; the sums from a depth to the end meet in its nodes.
    own = nodes.select(
        "conv_id",
        (F.col("depth") + 1).alias("at"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        F.coalesce((F.col("n_convs") - 1) * F.col("chars"), F.lit(0)).alias("saved_tokens"),
    )
    sums = ["n_leaves", "saved_tokens"]
    steps = paths.select("conv_id", (F.col("depth") + 1).alias("at"), "name").join(own, ["conv_id", "at"], "left").fillna(0, sums)
    ways = sums_to_the_end(steps, sums, height).select("conv_id", (F.col("at") - 1).alias("depth"), *sums)
    below = paths.join(ways, ["conv_id", "depth"]).groupBy("depth", "name").agg(*(F.sum(c).alias(c) for c in sums))

    ends = lengths.select("conv_id", F.col("turns").alias("depth")).join(paths, ["conv_id", "depth"]).select("name", "depth", F.col("conv_id").alias("end"))
    ends = ends.join(nodes.select("name", "depth", "conv_id"), ["name", "depth"]).select("conv_id", "depth", "end")
    # Conversations that end alike span several ranges; only their joined pieces meet in one task, which keeps none of them.
    pieces = ends.repartitionByRange("conv_id", "depth", "end").sortWithinPartitions("conv_id", "depth", "end")
    pieces = pieces.mapInArrow(_pieces, "conv_id long, depth long, first long, ids string").repartition("conv_id", "depth")
    digests = pieces.sortWithinPartitions("conv_id", "depth", "first").mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")

    out = nodes.join(below, ["depth", "name"]).join(digests, ["conv_id", "depth"], "left")
    return out.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )
