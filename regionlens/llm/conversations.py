"""Repair of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn and then one or more
pairs of a user and an assistant turn. Turns can be kept, given another role,
deleted, or inserted without text. The cheapest way to a sound conversation is
found by weighted interval parsing (CYK). The grammar's symbols are fragments
of sound conversations, named by their first and last role; a rule joins two
fragments where one role may follow the other. Each span of turns has a cell
with the least (cost, edits) for every fragment, and spans are joined bottom-up,
each length twice the one before. As a fragment cut anywhere gives two
fragments, one cut of each span finds the least; the others need no trial.

Conversations may be of any length: pieces of at most PIECE turns are parsed
apart, and the cells of the pieces are joined in the same way.
"""

from __future__ import annotations

import hashlib
import re
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.session import run_dir

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3      # costs; a truncated turn costs extra unless it is deleted
FOLLOWS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

# Turns parsed together: 2 to the power of this.
PIECE_BITS = 12

# White space of the texts, as a character class.
_BLANKS = r"\x20\x09-\x0D"


def _turn_cell(symbol: str) -> dict:
    """Least (cost, edits) for each fragment that one turn can become.

    Insertions before the turn belong to its cell. The symbol is the first
    letter of the role, in upper case if the text is truncated, or `-` for a
    turn that has to go.
    """
    cell = {"": (DELETE, "D")}
    if symbol == "-":
        return cell
    role, extra = symbol.lower(), TRUNCATED if symbol.isupper() else 0
    for new in "sua":
        if new == role or new in ROLES:
            cell[2 * new] = (extra, "K") if new == role else (RENAME + extra, "R")
    grown = True
    while grown:
        grown = False
        for fragment, (cost, edits) in list(cell.items()):
            for new in ROLES:
                name, found = new + fragment[-1:], (cost + INSERT, "I" + edits)
                if fragment and new + fragment[0] in FOLLOWS and found < cell.get(name, (float("inf"),)):
                    cell[name], grown = found, True
    return cell


def _join(left: dict, right: dict) -> dict:
    """The cell of two neighbouring spans."""
    cell = {}
    for a, (cost_a, edits_a) in left.items():
        for b, (cost_b, edits_b) in right.items():
            if not a or not b or a[1] + b[0] in FOLLOWS:
                name, found = (a + b)[:1] + (a + b)[-1:], (cost_a + cost_b, edits_a + edits_b)
                if found < cell.get(name, (float("inf"),)):
                    cell[name] = found
    return cell


def _parse(cells: list) -> dict:
    """The cell of a whole row of spans, joined bottom-up."""
    while len(cells) > 1:
        cells = [_join(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def _finish(cell: dict) -> tuple[int, str]:
    """Least (cost, edits) of a sound conversation, with insertions after the last turn."""
    found = []
    for fragment, (cost, edits) in cell.items():
        if fragment[:1] != "a":
            missing = {"": 0, "a": 0, "u": 1, "s": 2}[fragment[-1:]]
            found.append((cost + missing * INSERT, edits + missing * "I"))
    return min(found)


# Results of short pieces that a task has met; most conversations are alike.
_PARSED = {}


def _parse_piece(symbols: str, initials: str) -> dict:
    """Cells of one piece. The edits are kept apart: cells name them by their place in ASCII order.

    All edits of a piece end in the same turn, so none is the beginning of
    another one, and comparing places is as good as comparing the edits.
    """
    if len(symbols) > 24:
        return _parse_turns(symbols, initials)
    if len(_PARSED) > 1 << 15:
        _PARSED.clear()
    if (symbols, initials) not in _PARSED:
        _PARSED[symbols, initials] = _parse_turns(symbols, initials)
    return _PARSED[symbols, initials]


def _parse_turns(symbols: str, initials: str) -> dict:
    cell = _parse([_turn_cell(s) for s in symbols])
    edits = sorted({e for _, e in cell.values()})
    return {"cells": [(name, cost, edits.index(e)) for name, (cost, e) in cell.items()], "edits": edits,
            "ends": initials[0] + initials[-1], "illegal": sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:]))}


def _parse_conversation(pieces: list) -> dict:
    """Cost, adjacent roles that may not follow each other, and which edits each piece takes."""
    cost, edits = _finish(_parse([{name: (cost, chr(place)) for name, cost, place in p["cells"]} for p in pieces]))
    between = sum(a["ends"][1] + b["ends"][0] not in FOLLOWS for a, b in zip(pieces, pieces[1:]))
    return {"cost": cost, "illegal": between + sum(p["illegal"] for p in pieces),
            "choices": [(p["piece"], ord(c), edits[len(pieces):] if p is pieces[-1] else "") for p, c in zip(pieces, edits)]}


def _number_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, with row numbers that are consecutive inside a partition."""
    path = run_dir(turns.sparkSession, "turns")
    lines = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    # Whole texts would weigh on the sample that sets the ranges; the hash makes equal turns neighbours.
    lines.orderBy(F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", F.substring("text", 1, 64), F.xxhash64("text")) \
        .select(F.monotonically_increasing_id().alias("row"), "*").write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def _faults(lines: DataFrame) -> DataFrame:
    """The first fault of each turn, and the letter of its role."""
    facts = lines.select(
        "row", "conv_id", "turn", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"),
        (~F.col("text").rlike(f"[^{_BLANKS}]")).alias("blank"), (~F.col("text").rlike(f"[.!?][{_BLANKS}]*\\z")).alias("truncated"),
        F.md5(F.concat("role", F.lit("\0"), "text")).alias("said"))
    first = facts.groupBy("conv_id", "said").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    return facts.join(first, "row", "left").select("row", "conv_id", "turn", "initial", fault.alias("fault"))


def _add(rows: DataFrame, more: DataFrame) -> DataFrame:
    """Columns of `more`, which has one row for each conv_id at most; a null conv_id finds its like."""
    more = more.withColumnRenamed("conv_id", "_id")
    return rows.join(more, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")


def _edit_turns(rows):
    """Apply edits to turns: rows are turns in order, and each piece's edits before its turns."""
    conversation, last, place, left = None, "", 0, iter(())

    def put(edits, role=None, text=None):
        nonlocal last, place
        for edit in edits:
            if edit != "D":
                name = role if edit == "K" else ROLES["a" if last == "u" else "u"]
                last, place = name[0], place + 1
                yield conversation, place, name, "" if edit == "I" else text

    for conv_id, piece, edits, role, text in rows:
        if edits is None:
            yield from put(next(left), role, text)
            continue
        for after in left:                      # insertions after the last turn
            yield from put(after)
        if piece == 0:
            conversation, last, place = conv_id, "", 0
        left = iter(re.findall("I*[DKR]|I+", edits))
    for after in left:
        yield from put(after)


def _repaired(batches):
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "edits", "role", "text"))))
    for part in batched(_edit_turns(rows), 1000):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names=["conv_id", "place", "role", "text"])


def plan_repairs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cost of each conversation, and the edits of each piece of it."""
    spark = lines.sparkSession
    path = run_dir(spark, "faults")
    _faults(lines).write.parquet(path)
    facts = spark.read.parquet(path)
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    totals = facts.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).alias("gaps"), *counts)

    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    in_order = F.sort_array(F.collect_list(F.struct("row", symbol.alias("symbol"), "initial")))
    cells = F.udf(_parse_piece, "cells array<struct<name: string, cost: long, place: int>>, edits array<string>, ends string, illegal long",
                  useArrow=True)
    path = run_dir(spark, "pieces")
    facts.groupBy("conv_id", F.shiftright("row", PIECE_BITS).alias("piece")).agg(F.min("row").alias("row"), in_order.alias("turns")).select(
        "conv_id", "piece", "row", cells(F.array_join("turns.symbol", ""), F.array_join("turns.initial", "")).alias("parsed")).write.parquet(path)
    pieces = spark.read.parquet(path).select("conv_id", "piece", "row", "parsed.*")

    choose = F.udf(_parse_conversation, "cost long, illegal long, choices array<struct<piece: long, place: int, after: string>>", useArrow=True)
    parsed = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "ends", "illegal", "cells"))).alias("pieces")) \
        .select("conv_id", choose("pieces").alias("found")).select("conv_id", "found.*")
    chosen = parsed.select(F.col("conv_id").alias("_id"), F.posexplode("choices").alias("number", "choice")) \
        .select("_id", "number", F.col("choice.piece").alias("_piece"), "choice.place", "choice.after")
    edits = pieces.join(chosen, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("piece") == F.col("_piece"))).select(
        "conv_id", F.col("number").alias("piece"), "row", F.concat(F.get("edits", "place"), "after").alias("edits"))
    return _add(totals, parsed.select("conv_id", "illegal", "cost")), edits


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation with the cheapest edits.

    Takes the columns conv_id, turn, role and text; others are ignored. Turns
    are read in the order of `turn`, nulls first; rows with the same turn stand
    in the order of their role, then of their text's first 64 letters. A null role or text counts as one space, and a
    null conv_id is a conversation like any other. Costs: another role 3, an
    inserted turn 3, a deleted turn 4, a truncated turn that stays 3. Blank and
    repeated turns have to go. Of equally cheap repairs, the one whose edits come
    first in ASCII order is taken. An empty table gives no rows.

    Returns two tables. The first has one row for each conversation: conv_id,
    gaps (missing turn numbers), the turns whose first fault is blank, duplicate
    or truncated, illegal (neighbours whose roles may not follow each other),
    cost and audit (K keep, R other role, D delete, I insert, in order). The
    second has the repaired turns: conv_id, place (from 1), role and text. There,
    a conversation's turns follow each other in one partition; they pass through
    its task one by one, whatever their number.
    """
    lines = _number_turns(turns)
    found, edits = plan_repairs(lines)
    audits = edits.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "edits"))).alias("pieces")) \
        .select("conv_id", F.array_join("pieces.edits", "").alias("audit"))
    none = F.lit(None).cast("string")
    rows = edits.select("conv_id", "row", "piece", "edits", none.alias("role"), none.alias("text")).unionByName(
        lines.select("conv_id", "row", F.lit(None).cast("int").alias("piece"), none.alias("edits"), "role", "text"))
    repaired = rows.repartition("conv_id").sortWithinPartitions("conv_id", "row", F.asc_nulls_last("piece")) \
        .mapInArrow(_repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string")
    return _add(found, audits), repaired


def _digest(batches):
    """SHA-256 of each conversation's lines, `role:text` joined by line ends."""
    conversation, digest, found = None, None, []
    for batch in batches:
        for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 1:
                if digest:
                    found.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, hashlib.sha256()
            digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["conv_id", "sha256"])
            found = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conversation]), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of the repaired turns of each conversation that has any.

    Takes the second table of `repair_conversations` as it is: a conversation's
    turns have to follow each other in one partition.
    """
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(
        _digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
