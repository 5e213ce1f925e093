"""Chat transcripts: drop logged snapshots of longer conversations, then render the rest.

Chat logs often store a conversation again after every turn, so most entries
are the beginning of a longer one. Every turn gets hashes of the conversation
up to it. A conversation whose whole hash equals such a prefix hash of a longer
one is a snapshot and goes; of equal conversations the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestar.llm.storage import stored

# Turns per block. Running values are computed within blocks and carried over
# by one row per block, so a very long conversation is spread over many tasks.
BLOCK_TURNS = 1024
# Turns rendered into one row at most; longer conversations continue in the next part.
PART_TURNS = 512


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "position", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def _before(value: Column, blocks: Window) -> Column:
    return F.coalesce(value.over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and hash every prefix.

    Rows repeated whole count once. Turns sort by number (missing numbers
    first), ties by role and text. Adds ``position`` (from 1) and two 64-bit
    prefix hashes ``h1`` and ``h2``, together with the turn's own ``t1`` and
    ``t2``. The prefix hash is the exclusive or of hashes that include the
    position, so it depends on the order and extends turn by turn.
    """
    rows = (turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
            .withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-2**62))))
    blocks = Window.partitionBy("conv_id").orderBy("block")
    sizes = rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("conv_id", "block", _before(F.sum("n"), blocks).alias("earlier"))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    rows = (rows.join(sizes, ["conv_id", "block"])
            .withColumn("position", F.col("earlier") + F.row_number().over(inside))
            .withColumns({"t1": _turn_hash(1), "t2": _turn_hash(2)}))
    carried = rows.groupBy("conv_id", "block").agg(F.bit_xor("t1").alias("x1"), F.bit_xor("t2").alias("x2"))
    carried = carried.select("conv_id", "block", _before(F.bit_xor("x1"), blocks).alias("x1"),
                             _before(F.bit_xor("x2"), blocks).alias("x2"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(carried, ["conv_id", "block"]).select(
        "conv_id", "position", "role", "text", "t1", "t2",
        F.bit_xor("t1").over(so_far).bitwiseXOR(F.col("x1")).alias("h1"),
        F.bit_xor("t2").over(so_far).bitwiseXOR(F.col("x2")).alias("h2"))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Conversations that begin no longer one: ``conv_id``, ``n_turns`` and ``n_copies`` (equal ones)."""
    whole = (prefixes.groupBy("conv_id").agg(F.max(F.struct("position", "h1", "h2")).alias("end"))
             .groupBy("end.position", "end.h1", "end.h2")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies")))
    # What stood before each later turn is a prefix of a longer conversation.
    shorter = prefixes.where("position > 1").select(
        (F.col("position") - 1).alias("position"), F.col("h1").bitwiseXOR(F.col("t1")).alias("h1"),
        F.col("h2").bitwiseXOR(F.col("t2")).alias("h2")).distinct()
    return (whole.join(shorter, ["position", "h1", "h2"], "left_anti")
            .select("conv_id", F.col("position").alias("n_turns"), "n_copies"))


def _plain(text: Column) -> Column:
    """``text`` with a backslash wherever it could be read as a marker."""
    return F.regexp_replace(text, r"<([|\\])", r"<\\$1")


def render_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render every maximal conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``part`` (from 0), ``n_turns`` and ``n_copies`` of the
    conversation, and ``text``: each turn as ``<|im_start|>role``, a line
    break, the text and ``<|im_end|>``. A conversation of over ``part_turns``
    turns continues in further parts, whose texts join to the whole. A
    backslash is put after ``<`` where a role or text holds ``<|`` or ``<\\``, and
    a role's line breaks become spaces, so neither can forge a marker. A missing role reads ``unknown``, a missing text is
    empty, and rows without conv_id are left out.
    """
    prefixes = stored(turn_prefixes(turns), "prefixes")
    role = F.translate(_plain(F.coalesce("role", F.lit("unknown"))), "\r\n", "  ")
    piece = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), _plain(F.coalesce("text", F.lit(""))),
                     F.lit("<|im_end|>\n"))
    pieces = prefixes.select("conv_id", "position", F.floor((F.col("position") - 1) / part_turns).alias("part"),
                             piece.alias("piece"))
    return (pieces.join(maximal_conversations(prefixes), "conv_id")
            .groupBy("conv_id", "part", "n_turns", "n_copies")
            .agg(F.sort_array(F.collect_list(F.struct("position", "piece"))).alias("pieces"))
            .select("conv_id", "part", "n_turns", "n_copies", F.array_join("pieces.piece", "").alias("text")))
