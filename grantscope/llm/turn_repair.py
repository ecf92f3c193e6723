"""Conversations mended by the cheapest edits, found by an auction.

Mending is a shortest path: a node is a turn still to be read and what was
written last; an arc keeps, renames, deletes or inserts a turn at a whole
number's cost. In the auction every node has a price. A path starts at a node
and looks at its last one: if its price is below that of the best arc onwards,
the price rises and the path gives up the node; otherwise the path goes on
along that arc. When it meets a node whose price is settled, its own start is.
Settled prices are the exact costs to the end, so arcs that cost just the
difference of two prices are those of cheapest paths. Following them by the
least letter gives the first of all cheapest edit sequences.

Turns are dealt in ranges, so a very long conversation is spread over tasks.
What crosses a border is four prices and the state of the path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from math import inf
from pickle import dumps, loads
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from grantscope.llm.texts import ARROW
from grantscope.sources.store import ensure_checkpoint_dir

BLANKS = " \t\n\v\f\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What may still be written last after each state.
AHEAD = ((NOTHING, SYSTEM, USER, ASSISTANT), (SYSTEM, USER, ASSISTANT), (USER, ASSISTANT), (USER, ASSISTANT))
#: Role initials that may follow each other.
FOLLOWS = {"su", "ua", "au"}
RENAME, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: Read after the last turn of a conversation.
END = ("", "end")
#: Rows sent back to Spark at once.
BATCH = 5000


@cache
def arcs(initial: str, fault: str | None) -> tuple[tuple[tuple[str, int, int, int], ...], ...]:
    """For each state, the (letter, cost, turns read, next state) of each edit, by letter."""
    found = []
    for state in range(4):
        role, then = ("a", ASSISTANT) if state == USER else ("u", USER)
        edits = [("I", INSERT, 0, then)]
        if (initial, fault) == END:
            if state in (NOTHING, ASSISTANT):
                edits.append(("", 0, 1, state))
        else:
            edits.append(("D", DELETE, 1, state))
            if fault not in ("blank", "duplicate"):
                late = UNFINISHED if fault == "truncated" else 0
                edits.append(("R", RENAME + late, 1, then))
                if initial == role:
                    edits.append(("K", late, 1, then))
                elif initial == "s" and state == NOTHING:
                    edits.append(("K", late, 1, SYSTEM))
        found.append(tuple(sorted(edits)))
    return tuple(found)


Code = tuple[str, str | None]


def settle(turns: list[Code], after: list[float]) -> list[list[float]]:
    """The least cost from before each turn, in each state, to the end.

    ``turns`` are (role initial, fault); ``after`` are the costs behind the
    last one. The last list returned is ``after``.
    """
    prices = [after]
    for turn in reversed(turns):
        behind, edits = prices[-1], arcs(*turn)
        here = [min(behind[s] for s in AHEAD[state]) for state in range(4)]  # no arc can beat these
        settled = {state for state in range(4) if here[state] == inf}
        for start in range(4):
            path = [] if start in settled else [start]
            while path:
                state = path[-1]
                least, read, then = min((cost + (behind if read else here)[to], read, to) for _, cost, read, to in edits[state])
                if here[state] < least:
                    here[state] = least
                    if len(path) > 1:
                        path.pop()
                elif read or then in settled:
                    path = []
                else:
                    path.append(then)
            settled.add(start)
        prices.append(here)
    return prices[::-1]


def trace(turns: list[Code], prices: list[list[float]], state: int) -> Iterator[tuple[int, str, int]]:
    """(turn, edit, state after it) along the first of the cheapest paths."""
    at = 0
    while at < len(turns):
        here = prices[at][state]
        letter, _, read, state = next(a for a in arcs(*turns[at])[state] if here == a[1] + prices[at + a[2]][a[3]])
        yield at, letter, state
        at += read


class Turn(NamedTuple):
    """A row as the workers read it."""

    conv: object
    range: int
    turn: int | None
    role: str
    text: str
    fault: str | None

    @property
    def code(self) -> Code:
        return self.role[:1], self.fault


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Turn]]:
    """The rows of each conversation in this range, from sorted batches."""
    rows = (Turn(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return (list(rows) for _, rows in groupby(rows, key=lambda row: row.conv))


def _at_borders(ranged: DataFrame, summary: Callable[[list[Turn]], object]) -> list[tuple[int, object, object]]:
    """(range, conversation, summary) of the first and the last one in each range.

    Only these can go on in another range, so the driver gets two rows from each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for rows in _conversations(batches):
            first, last = first or rows, rows
        outer = [rows for rows in (first, last if last is not first else None) if rows]
        if outer:
            found = [dumps((rows[0].range, rows[0].conv, summary(rows))) for rows in outer]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["found"])

    return sorted((loads(row.found) for row in ranged.mapInArrow(run, "found binary").collect()), key=lambda part: part[0])


class Part(NamedTuple):
    """What surrounds the rows of a conversation in one range."""

    after: list[float] | None = None  # costs behind its last row, if others follow
    before: tuple[int | None, str] | None = None  # turn and role initial of the row before
    state: int = NOTHING


def _parts(ranged: DataFrame) -> dict[tuple[int, object], Part]:
    """The parts of conversations that lie in more than one range."""

    def costs(rows: list[Turn]) -> tuple:
        codes = [row.code for row in rows]
        to_each = [settle(codes, [0 if s == end else inf for s in range(4)])[0] for end in range(4)]
        return to_each, (rows[-1].turn, rows[-1].role[:1])

    found: dict[object, list] = {}
    for place, conv, summary in _at_borders(ranged, costs):
        found.setdefault(conv, []).append((place, *summary))
    parts = {}
    for conv, pieces in found.items():
        after = None
        for i in reversed(range(len(pieces) if len(pieces) > 1 else 0)):
            place, to_each, _ = pieces[i]
            parts[place, conv] = Part(after, pieces[i - 1][2] if i else None)
            after = after or settle([END], [0] * 4)[0]
            after = [min(after[end] + to_each[end][s] for end in range(4)) for s in range(4)]
    if not parts:
        return parts

    def ends(rows: list[Turn]) -> list[int]:
        part = parts.get((rows[0].range, rows[0].conv))
        if not part or not part.after:
            return []
        codes = [row.code for row in rows]
        prices = settle(codes, part.after)
        return [[then for *_, then in trace(codes, prices, state)][-1] for state in range(4)]

    states: dict[object, int] = {}
    for place, conv, then in _at_borders(ranged, ends):
        if (place, conv) in parts:
            state = states.get(conv, NOTHING)
            parts[place, conv] = parts[place, conv]._replace(state=state)
            states[conv] = then[state] if then else state
    return parts


FIELDS = {
    "position": "long", "edit": "string", "role": "string", "text": "string",
    "turn": "long", "fault": "string", "out_of_turn": "boolean", "new_turn": "boolean",
}


def _edited(rows: list[Turn], part: Part) -> Iterator[tuple]:
    """``FIELDS`` of every edit, after the conversation's id."""
    codes = [row.code for row in rows] + ([] if part.after else [END])
    prices = settle(codes, part.after or [0] * 4)
    before = part.before
    for i, (at, edit, state) in enumerate(trace(codes, prices, part.state)):
        place = (rows[0].range << 40) + i
        written = "assistant" if state == ASSISTANT else "user"
        if edit == "I":
            yield rows[0].conv, place, edit, written, "", None, None, False, False
        elif edit:
            row = rows[at]
            role, text = (None, None) if edit == "D" else (row.role if edit == "K" else written, row.text)
            out_of_turn = before is not None and before[1] + row.role[:1] not in FOLLOWS
            new_turn = row.turn is not None and (before is None or before[0] != row.turn)
            yield row.conv, place, edit, role, text, row.turn, row.fault, out_of_turn, new_turn
            before = row.turn, row.role[:1]


def repair_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per edit: the conversation's id, and

    * ``position``: its place among the conversation's edits, with gaps;
    * ``edit``: K (keep), R (rename to user or assistant), D (delete) or I (insert);
    * ``role``, ``text``: the turn as mended, null if deleted;
    * ``turn``: the number of the turn read, null for an insert;
    * ``fault``: blank, duplicate (said before in the same role) or truncated
      (not ended by ``.``, ``!`` or ``?``), the first that holds;
    * ``out_of_turn``: the role can't follow that of the row before;
    * ``new_turn``: the row has another turn number than the row before.

    A mended conversation starts with at most one system turn, followed by
    pairs of user and assistant, or is empty. Blank and duplicate turns are
    always deleted. Of equally cheap mendings the one whose edits come first in
    the alphabet is taken. Rows are read by turn number, nulls first, then by
    role and text. A null role or text counts as empty; rows without a
    conversation id belong to no conversation and are left out.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    said = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn")) > 1
    ending = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(ending == "", "blank")
        .when(earlier, "duplicate")
        .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        said.withColumn("fault", fault)
        .repartitionByRange(ranges, "conv", "turn", "role")
        .sortWithinPartitions("conv", "turn", "role", "text")
        .select("conv", F.spark_partition_id().alias("range"), "turn", "role", "text", "fault")
        .checkpoint()
    )
    parts = _parts(ranged.withColumn("text", F.lit("")))
    schema = StructType([StructField(conv_col, turns.schema[conv_col].dataType)])
    for name, kind in FIELDS.items():
        schema.add(name, kind)
    kinds = [to_arrow_type(schema[0].dataType), *(ARROW[kind] for kind in FIELDS.values())]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[tuple] = []
        for rows in _conversations(batches):
            ready += _edited(rows, parts.get((rows[0].range, rows[0].conv), Part()))
            if len(ready) >= BATCH:
                yield batch(ready)
                ready = []
        if ready:
            yield batch(ready)

    return ranged.mapInArrow(run, schema)
