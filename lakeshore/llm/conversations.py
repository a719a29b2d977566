"""Repair of chat conversations: the cheapest edits that give turns in a sound order.

A sound conversation may open with a system turn, then a user and an assistant speak
in turns, and the assistant has the last word. A conversation without turns is sound too.

The edits come from a dynamic program over the turns. One pass from the last turn to
the first works out what the rest of the conversation costs from each state, but keeps
this only at checkpoints, the square root of the length apart. A pass from the
first turn on computes the costs between two checkpoints again and walks along the edits
that reach the least cost. So no task ever holds more than one such block of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAULTS = ("blank", "duplicate", "truncated")
SPACE = " \t\n\x0b\f\r"
# States: nothing said yet, after the system, after the user, after the assistant.
DONE = (0, float("inf"), float("inf"), 0)
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# Who has to speak next is clear in every state, as is the state after that.
NEXT, SPEAKER = (2, 2, 3, 2), ("user", "user", "assistant", "user")
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

Costs = tuple[float, float, float, float]


def with_inserts(costs: Costs) -> Costs:
    """Least cost from each state if turns may be inserted first."""
    for _ in range(2):
        costs = tuple(min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs))
    return costs


def edit_costs(after: Costs, initial: str, fault: str, state: int) -> dict[str, float]:
    """Cost of the rest of the conversation for each edit of the coming turn."""
    found = {"D": DELETE + after[state]}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED * (fault == "truncated")
        if (state, initial) in KEPT:
            found["K"] = extra + after[KEPT[state, initial]]
        found["R"] = REROLE + extra + after[NEXT[state]]
    return found


@lru_cache(100_000)
def relative(after: Costs, initial: str, fault: str) -> Costs:
    return with_inserts(tuple(min(edit_costs(after, initial, fault, s).values()) for s in range(4)))


def costs_before(after: Costs, initial: str, fault: str) -> Costs:
    """Least cost from each state before a turn, given the costs after it."""
    least = min(after)
    return tuple(least + c for c in relative(tuple(c - least for c in after), initial, fault))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 5000, most_chars: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in chain(rows, [None]):
        if held and (row is None or len(held) == most or size > most_chars):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
        if row is not None:
            held.append(row)
            size += sum(len(v) for v in row if isinstance(v, str))


def checkpoints(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Block length, and costs at the end of each block, of conversations read from their last turn to their first."""
    for key, rows in groupby(turns, itemgetter(0)):
        costs, step, ends = with_inserts(DONE), 0, []
        for _, place, initial, fault in rows:
            step = step or isqrt(place - 1) + 1
            if not ends or place % step == 0:
                ends.append(costs)
            costs = costs_before(costs, initial, fault)
        yield key, step, [c for end in reversed(ends) for c in end]


def edits(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The cheapest edits in order: ``(key, edit, turn, role, text, fault, old_role)``.

    Where several are as cheap, the alphabetically first letter is taken.
    """
    for key, rows in groupby(turns, itemgetter(0)):
        state = 0
        for first in rows:
            _, _, _, _, _, gap, end, _ = first
            block, costs = [first, *islice(rows, gap - 1)], [tuple(end)]
            for _, _, role, _, fault, *_ in reversed(block):
                costs.append(costs_before(costs[-1], role[:1], fault))
            for _, turn, role, text, fault, *_ in block:
                now, after = costs.pop(), costs[-1]
                while True:
                    tight = [e for e, c in edit_costs(after, role[:1], fault, state).items() if c == now[state]]
                    if "D" in tight or now[state] != INSERT + now[NEXT[state]]:
                        break
                    yield key, "I", None, SPEAKER[state], "", None, None
                    state = NEXT[state]
                edit = tight[0]
                yield key, edit, turn, SPEAKER[state] if edit == "R" else role, text, fault, role
                state = {"D": state, "K": KEPT.get((state, role[:1])), "R": NEXT[state]}[edit]
        while DONE[state]:
            yield key, "I", None, SPEAKER[state], "", None, None
            state = NEXT[state]


def find_faults(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Number each conversation's turns from 1 (``place``) and name the first fault of each.

    ``blank`` has no text, ``duplicate`` repeats role and text of an earlier turn, ``truncated``
    does not end a sentence. NULL roles and texts count as one space.
    """
    said = turns.select(F.struct(F.col(conv).alias("id")).alias("key"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    place = F.row_number().over(Window.partitionBy("key").orderBy(*order))
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(again, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return said.withColumn("place", place).withColumn("fault", fault)


def with_checkpoints(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns in order, sorted inside each partition; the first of each block has the costs at the block's ``end``."""
    found = find_faults(turns, conv, turn, role, text)

    def look_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([("key", first.schema.field(0).type), ("gap", pa.int32()), ("ends", pa.list_(pa.float64()))])
            yield from in_batches(checkpoints(rows_of(chain([first], batches))), schema)

    back = found.select("key", "place", F.left("role", F.lit(1)), "fault").sortWithinPartitions("key", F.desc("place"))
    marks = back.mapInArrow(look_back, f"key {found.schema['key'].dataType.simpleString()}, gap int, ends array<double>")
    opens = (F.col("place") - 1) % F.col("gap") == 0
    at = F.floor((F.col("place") - 1) / F.col("gap")).cast("int") * 4 + 1
    return found.join(marks, "key").select(
        "key", "turn", "role", "text", "fault", "gap", F.when(opens, F.slice("ends", at, F.lit(4))).alias("end"), "place"
    ).sortWithinPartitions("key", "place")


def repair(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make each conversation sound, one row each.

    Keeping a turn (K) is free, giving it to the user or the assistant (R) costs 3, deleting it (D) 4,
    inserting an empty one (I) 3; a truncated turn that stays costs 3 more. Blank and duplicate turns are
    deleted. Of equally cheap repairs the one with the alphabetically first letters is taken.

    Turns are taken by number, NULL first, ties by role and text. NULL roles and texts count as one
    space, rows with a NULL id are one conversation, and other columns are left out.
    Returns the id, ``step`` (from 1), ``edit``, ``turn``, ``role`` (the new one), ``text``, ``fault`` and
    ``old_role``; inserted turns have an empty text and no ``turn``.
    """
    ready = with_checkpoints(turns, conv, turn, role, text)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([("key", first.schema.field(0).type), ("step", pa.int64()), ("edit", pa.string()),
                                ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()),
                                ("old_role", pa.string())])
            done = groupby(edits(rows_of(chain([first], batches))), itemgetter(0))
            yield from in_batches(((k, i, *row[1:]) for k, rows in done for i, row in enumerate(rows, 1)), schema)

    done = ready.mapInArrow(walk, f"key {ready.schema['key'].dataType.simpleString()}, step long, edit string, turn long, "
                                  "role string, text string, fault string, old_role string")
    return done.select(F.col("key.id").alias(conv), *done.columns[1:])


def summary(done: Iterator[tuple]) -> Iterator[tuple]:
    """What was wrong with each conversation, its edits in letters, and a checksum of the repaired turns."""
    for key, rows in groupby(done, itemgetter(0)):
        first = last = before = None
        turns = illegal = cost = 0
        faults, letters, check, line = dict.fromkeys(FAULTS, 0), [], hashlib.sha256(), ""
        for _, edit, turn, role, text, fault, old_role in rows:
            letters.append(edit)
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
            if edit != "D":
                check.update(f"{line}{role}:{text}".encode())
                line = "\n"
            if edit == "I":
                continue
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        gaps = last - first + 1 - turns if turns else 0
        yield key, gaps, *faults.values(), illegal, cost, "".join(letters), check.hexdigest()


def audit(turns: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role",
          text: str = "text") -> DataFrame:
    """One row for each conversation that tells what ``repair`` finds and does.

    ``gaps`` are turn numbers missing between the first and last, ``blank``, ``duplicate`` and ``truncated`` turns
    by their first fault, ``illegal`` neighbours that may not follow each other, ``cost`` and letters (``audit``) of the
    edits, and ``repaired_sha256`` of the lines ``role:text``. Ids in ``ids`` without a turn get zeros and empty texts.
    """
    ready = with_checkpoints(turns, conv, turn, role, text)
    counts = ["gaps", *FAULTS, "illegal", "cost"]

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([("key", first.schema.field(0).type), *[(c, pa.int64()) for c in counts],
                                ("audit", pa.string()), ("repaired_sha256", pa.string())])
            yield from in_batches(summary(edits(rows_of(chain([first], batches)))), schema)

    told = ready.mapInArrow(tell, f"key {ready.schema['key'].dataType.simpleString()}, "
                                  + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string")
    if ids is not None:
        told = ids.select(F.struct(F.col(conv).alias("id")).alias("key")).distinct().join(told, "key", "left")
    empty = hashlib.sha256().hexdigest()
    return told.select(F.col("key.id").alias(conv), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                       F.coalesce("audit", F.lit("")).alias("audit"),
                       F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"))
