"""Chat turns recovered from plain transcripts by a hidden Markov model.

Each line of a transcript starts or continues a turn of some role. The model
sees a line's speaker marker, if it has one, its length and how it ends.
Viterbi finds the likeliest roles, and the turns are written in one format.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.texts import map_texts
from grantscope.sources.store import ensure_checkpoint_dir

#: Added to a role in the state of a line that continues its turn.
MORE = "/more"
#: A short name before a colon, perhaps in brackets or bold.
MARKER = re.compile(r"^\s*[\[<(*#]*\s*([A-Za-z][A-Za-z ]{0,15}?)\s*[\])>*]*\s*:[*]*\s*")
#: Marker names are told apart by a hash of so many values; 0 stands for none.
NAMES = 256
SMOOTHING = 0.1
#: A name before a colon is a role's speaker marker if it opens this share of the
#: role's turns, and so many of them; rarer ones belong to what is said.
MARKER_SHARE, MARKER_TURNS = 0.01, 5
TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"

FEATURES = {"marker": NAMES + 1, "length": 12, "ending": 4}


def marker_name(line: str) -> str:
    """What stands before a colon at the line's start, if it could name a speaker."""
    marker = MARKER.match(line)
    return marker[1].lower() if marker else ""


def line_features(line: str) -> tuple[int, int, int]:
    marker = marker_name(line)
    name = 1 + zlib.crc32(marker.encode()) % NAMES if marker else 0
    return name, min(len(line).bit_length(), 11), "?.:".find(line.rstrip()[-1:] or "-") + 1


@dataclass(frozen=True)
class RoleModel:
    """Log-probabilities of states: first, next given the last, and of features.

    ``markers`` has the (role, name) of each speaker marker.
    """

    states: list[str]
    first: np.ndarray
    following: np.ndarray
    features: list[np.ndarray]
    markers: frozenset[tuple[str, str]]


def fit(transcripts: DataFrame, text_col: str = "text", states_col: str = "states") -> RoleModel:
    """Count states and features in transcripts with a known state for each line.

    A state is a role, with ``/more`` for lines that continue a turn. Rows
    where texts and states differ in length, or hold nulls, are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text, states in zip(*batch.columns):
                lines, states = (text.as_py() or "").split("\n"), states.as_py() or []
                if len(lines) != len(states) or None in states:
                    continue
                found["first", states[0], ""] += 1
                found.update(("next", a, b) for a, b in zip(states, states[1:]))
                for line, state in zip(lines, states):
                    found.update((name, state, str(v)) for name, v in zip(FEATURES, line_features(line)))
                    if not state.endswith(MORE) and (name := marker_name(line)):
                        found["name", state, name] += 1
            kind, state, value = zip(*found) if found else ([], [], [])
            columns = [pa.array(c, pa.string()) for c in (kind, state, value)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found.values(), pa.int64())], ["kind", "state", "value", "n"])

    ensure_checkpoint_dir(transcripts.sparkSession)
    counts = (
        transcripts.select(text_col, states_col)
        .mapInArrow(count, "kind string, state string, value string, n long")
        .groupBy("kind", "state", "value")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    rows = counts.where("kind != 'name'").collect()  # a few numbers for each state
    turns = counts.where("kind = 'ending'").groupBy("state").agg(F.sum("n").alias("turns"))
    often = F.greatest(F.lit(MARKER_TURNS), MARKER_SHARE * F.col("turns"))
    names = counts.where("kind = 'name'").join(F.broadcast(turns), "state").where(F.col("n") >= often)
    markers = frozenset((r["state"], r["value"]) for r in names.collect())  # at most 1 / MARKER_SHARE for each role
    states = sorted({r["state"] for r in rows}) or ["user"]
    place = {s: i for i, s in enumerate(states)}
    first, following = np.full(len(states), SMOOTHING), np.full((len(states), len(states)), SMOOTHING)
    features = {name: np.full((len(states), size), SMOOTHING) for name, size in FEATURES.items()}
    for kind, state, value, n in rows:
        if kind == "first":
            first[place[state]] += n
        elif kind == "next":
            following[place[state], place[value]] += n
        else:
            features[kind][place[state], int(value)] += n
    log = lambda counts: np.log(counts / counts.sum(axis=-1, keepdims=True))
    return RoleModel(states, log(first), log(following), [log(f).T for f in features.values()], markers)


def likeliest(model: RoleModel, lines: list[str]) -> list[str]:
    """The state of each line on the best path; ties go to the first state by name."""
    seen = sum(table[list(v)] for table, v in zip(model.features, zip(*map(line_features, lines))))
    score, back = model.first + seen[0], []
    for now in seen[1:]:
        ways = score[:, None] + model.following
        back.append(ways.argmax(axis=0))
        score = ways.max(axis=0) + now
    path = [int(score.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return [model.states[i] for i in reversed(path)]


def _turns(model: RoleModel):
    def one(text: str) -> tuple[int, list[str], str]:
        turns: list[tuple[str, list[str]]] = []
        lines = text.split("\n") if text.strip() else []
        for line, state in zip(lines, likeliest(model, lines) if lines else []):
            role = state.removesuffix(MORE)
            if state.endswith(MORE) and turns and turns[-1][0] == role:
                turns[-1][1].append(line)
            else:
                marked = (role, marker_name(line)) in model.markers
                turns.append((role, [MARKER.sub("", line) if marked else line]))
        chat = "".join(TURN.format(role=role, text="\n".join(said)) for role, said in turns)
        return len(turns), [role for role, _ in turns], chat

    return one


def format_chats(transcripts: DataFrame, model: RoleModel, **columns: str) -> DataFrame:
    """(id, n_turns, roles, chat) of every transcript; null and blank ones have no turns."""
    fields = {"n_turns": "int", "roles": "array<string>", "chat": "string"}
    return map_texts(transcripts, _turns, (model,), fields, **columns)
