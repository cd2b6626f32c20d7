"""Chat conversations as training sequences in which shared turns appear once.

Conversations that begin with the same turns share a path in a prefix tree. The
tree is written depth first, each turn once. A turn's position ids go on from
its parent's, and its attention intervals say which earlier stretches of the
output are its ancestors, so that it sees its own conversation only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + r"\n", re.S)
TRAINED_ROLE = "assistant"
OUT_ROWS = 1000


def escape(text: str) -> str:
    """``<|`` never appears in the result: each ``<\\\\..|`` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn in the template, and where the escaped text lies in it."""
    # A role is one line; its line breaks are written as \\n.
    head = f"{START}{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def parse_turn(turn: str) -> tuple[str, str]:
    """Role and text back from ``format_turn``."""
    role, text = TURN.fullmatch(turn).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(text)


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == OUT_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(0, batch.num_rows, OUT_ROWS):
            yield from batch.slice(k, OUT_ROWS).to_pylist()


def _chained(turns: DataFrame) -> DataFrame:
    """Every turn with ``node``, a name of itself and all turns before it. The
    last turn of a conversation also has ``path``, the names of all its turns.

    Turns arrive sorted by conversation and are read as a stream, so that a
    very long conversation takes no more memory than a short one.
    """
    out = turns.sparkSession.createDataFrame(
        [],
        f"conv {turns.schema['conv'].dataType.simpleString()}, depth long, node binary, path binary, turn_text string, "
        "position long, loss_start long, loss_end long",
    )
    schema = out.toArrow().schema

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            last, conv, depth, node, path, position = None, object(), 0, b"", bytearray(), 0
            for row in _rows(batches):
                ended = row["conv"] != conv
                if last is not None:
                    yield last | {"path": bytes(path)} if ended else last
                if ended:
                    conv, depth, node, path, position = row["conv"], 0, b"", bytearray(), 0
                text, low, high = format_turn(row["role"], row["text"])
                node = hashlib.blake2b(node + text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
                path += node
                trained = row["role"] == TRAINED_ROLE
                last = {
                    "conv": conv, "depth": depth, "node": node, "path": None, "turn_text": text, "position": position,
                    "loss_start": low if trained else 0, "loss_end": high if trained else 0,
                }
                depth, position = depth + 1, position + len(text)
            if last is not None:
                yield last | {"path": bytes(path)}

        yield from _in_batches(rows(), schema)

    ordered = turns.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    return stored(ordered.mapInArrow(chain, out.schema), "chat_turns")


def _places(chained: DataFrame) -> DataFrame:
    """``node, owner``: the first of the conversations that pass through a node, in an
    order in which those that share turns are neighbours.

    Sorted by their paths, the conversations through any node follow one another. So
    nodes sorted by owner and depth come depth first, however deep they branch."""
    paths = chained.filter("path IS NOT NULL").repartitionByRange("path", "conv").sortWithinPartitions("path", "conv")
    # The ids rise over the sorted partitions.
    order = stored(paths.select(F.col("conv").alias("_conv"), F.monotonically_increasing_id().alias("place")), "chat_order")
    through = chained.select("conv", "node").join(order, F.col("conv").eqNullSafe(F.col("_conv")))
    return through.groupBy("node").agg(F.min(F.struct("place", "conv")).alias("owner"))


def _laid_out(nodes: DataFrame) -> DataFrame:
    """``nodes`` in depth-first order with ``start``, the characters before
    each in the whole output. Every task adds up its own stretch of the sorted
    nodes; one row per task then says where each stretch begins."""
    ordered = nodes.repartitionByRange("place", "depth").sortWithinPartitions("place", "depth")
    out = nodes.sparkSession.createDataFrame([], nodes.schema).select("*", F.lit(0).alias("_part"), F.lit(0).cast("long").alias("_local"))
    schema = out.toArrow().schema

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            part, total = TaskContext.get().partitionId(), 0
            for row in _rows(batches):
                yield row | {"_part": part, "_local": total}
                total += len(row["turn_text"])

        yield from _in_batches(rows(), schema)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema)
    local = stored(ordered.mapInArrow(add_up, columns), "chat_layout")
    ends = local.groupBy("_part").agg(F.max(F.col("_local") + F.length("turn_text")).alias("size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("_part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("_start"))
    # One row per task of the sort, so the broadcast is bounded by their number.
    return local.join(F.broadcast(starts), "_part").withColumn("start", F.col("_start") + F.col("_local")).drop("_part", "_local", "_start")


def pack_conversations(
    conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The packed output and the way through it.

    The first table has one row per distinct turn in its context: ``start``
    and ``end`` in the output, ``turn_text``, ``position`` (the position id of
    its first character), ``loss_start`` and ``loss_end`` within the turn, and
    ``attends``, the intervals of its ancestors. Ordered by ``start`` it is the
    training sequence, counted in characters. The second has ``conv, depth,
    start`` for each turn of each conversation.

    Null texts and roles count as empty; a null conversation id is one
    conversation. Turns with the same number, or none, are ordered by role and
    text, and repeated rows are turns of their own. Other columns are ignored.
    """
    turns = conversations.select(
        F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"),
        *(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))),
    )
    chained = _chained(turns)
    # Equal nodes agree in all these columns, so any row will do; sums are partial, however common a first turn is.
    same = ["depth", "turn_text", "position", "loss_start", "loss_end"]
    nodes = chained.groupBy("node").agg(*(F.first(c).alias(c) for c in same)).join(_places(chained), "node")
    nodes = nodes.select("node", *same, "owner.place", F.col("owner.conv").alias("owner"))
    laid_out = stored(_laid_out(nodes), "chat_nodes")
    places = laid_out.select("node", "owner", "start", F.length("turn_text").alias("size"))
    way = stored(chained.select("conv", "depth", "node").join(places, "node"), "chat_paths")
    out = way.sparkSession.createDataFrame([], "node binary, attends array<struct<start:long,end:long>>")
    schema = out.toArrow().schema

    def ancestors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            conv, seen = object(), []
            for row in _rows(batches):
                if row["conv"] != conv:
                    conv, seen = row["conv"], []
                if row["owner"] == conv:
                    yield {"node": row["node"], "attends": [{"start": a, "end": b} for a, b in seen]}
                end = row["start"] + row["size"]
                if seen and seen[-1][1] == row["start"]:
                    seen = [*seen[:-1], (seen[-1][0], end)]
                else:
                    seen = [*seen, (row["start"], end)]

        yield from _in_batches(rows(), schema)

    by_conv = way.repartition("conv").sortWithinPartitions("conv", "depth")
    attends = by_conv.mapInArrow(ancestors, out.schema)
    packed = laid_out.join(attends, "node").select(
        "start", (F.col("start") + F.length("turn_text")).alias("end"), "turn_text", "position", "loss_start", "loss_end", "attends"
    )
    return packed, way.select("conv", "depth", "start")


def read_conversations(packed: DataFrame, way: DataFrame) -> DataFrame:
    """Each conversation as the packed output has it: ``conv_id, n_turns,
    turns_sha256`` (role, line break, text, line break for each turn),
    ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, and
    ``formatted_chars``."""
    turns = way.join(packed.select("start", "turn_text", "loss_start", "loss_end"), "start")
    out = way.sparkSession.createDataFrame(
        [],
        f"conv_id {way.schema['conv'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long",
    )
    schema = out.toArrow().schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            now, every, trained = None, hashlib.sha256(), hashlib.sha256()

            def finished() -> dict:
                return now | {"turns_sha256": every.hexdigest(), "loss_sha256": trained.hexdigest()}

            for row in _rows(batches):
                if now is None or row["conv"] != now["conv_id"]:
                    if now is not None:
                        yield finished()
                    now = {"conv_id": row["conv"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    every, trained = hashlib.sha256(), hashlib.sha256()
                role, text = parse_turn(row["turn_text"])
                every.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                masked = unescape(row["turn_text"][row["loss_start"] : row["loss_end"]])
                trained.update(masked.encode("utf-8", "surrogatepass"))
                now["n_turns"] += 1
                now["loss_chars"] += len(masked)
                now["formatted_chars"] += len(row["turn_text"])
            if now is not None:
                yield finished()

        yield from _in_batches(rows(), schema)

    return turns.repartition("conv").sortWithinPartitions("conv", "depth").mapInArrow(read, out.schema)
