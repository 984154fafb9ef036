"""Recovering the turns of chat transcripts and writing them in one format.

A transcript is plain text in which speakers are marked in any of many ways, or
now and then not at all.  A hidden Markov model reads its lines: the hidden
state is who speaks and whether the line opens a turn, what is seen are the
line's speaker marker and a few plain features.  Viterbi's algorithm finds the
most likely states, and each turn is then written in the canonical form.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.rows import map_texts, slices

ROLES = ("system", "user", "assistant")
#: A turn is opened by its first line and goes on in those that follow.
STATES = tuple((role, opens) for role in ROLES for opens in (True, False))
#: A short name with a sign on either side, at a line's start: "User:", "[bot]", "### Assistant", "<|user|>".
MARKER = re.compile(r"\s*(?:[#*<\[|]+\s*(\w{1,12})\s*[\]|>*:]*|(\w{1,12})\s*[:>])(?:\s+|$)")
UNSEEN = "?"
TURN = "<|{role}|>\n{text}<|end|>\n"


def marker(line: str) -> tuple[str, str]:
    """The speaker marker in lower case ("" if there is none) and the rest of the line."""
    found = MARKER.match(line)
    return ((found[1] or found[2]).lower(), line[found.end():]) if found else ("", line)


def features(line: str, before: str | None) -> tuple[str, ...]:
    return ("marker " + marker(line)[0], "after " + ("start" if before is None else "text" if before.strip() else "blank"),
            "line " + ("blank" if not line.strip() else "question" if line.rstrip().endswith("?") else "other"))


@dataclass(frozen=True)
class Model:
    start: np.ndarray
    step: np.ndarray
    seen: dict[str, np.ndarray]  # log chance of each feature value by state

    def states(self, lines: list[str]) -> list[int]:
        """The most likely state of each line."""
        best, back = None, []
        for i, line in enumerate(lines):
            chance = sum(self.seen.get(f, self.seen[f.split()[0] + " " + UNSEEN]) for f in features(line, lines[i - 1] if i else None))
            if best is None:
                best = self.start + chance
                continue
            paths = best[:, None] + self.step
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + chance
        path = [int(best.argmax())] if lines else []
        for came in reversed(back):
            path.append(int(came[path[-1]]))
        return path[::-1]


def fit(transcripts: DataFrame) -> Model:
    """A model of transcripts whose speakers are known.

    ``turns`` is an array of (role, text), each text as it stands in the
    transcript, marker included.  Roles other than system, user and assistant,
    and null texts, are left out.
    """
    def count(batches):
        seen = Counter()
        for part in slices(batches):
            for turns in part.column(0).to_pylist():
                state, before = "start", None
                for turn in turns or ():
                    if turn["role"] not in ROLES or turn["text"] is None:
                        continue
                    for i, line in enumerate(turn["text"].split("\n")):
                        now = str(STATES.index((turn["role"], i == 0)))
                        seen[state, now] += 1
                        seen.update((now, f) for f in features(line, before))
                        state, before = now, line
        yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in seen], pa.string()) for i in range(2)] + [pa.array(list(seen.values()), pa.int64())],
                                         names=["state", "next", "n"])

    counts = transcripts.select("turns").mapInArrow(count, "state string, next string, n bigint").groupBy("state", "next").agg(F.sum("n").alias("n"))
    # A marker that only a few lines in a million have is as good as unseen; so the model stays small.
    total = counts.where("state = 'start'").agg(F.sum("n")).first()[0] or 0
    seen = {(r.state, r.next): r.n for r in counts.where(F.col("n") >= total * 1e-5).collect()}
    states = [str(i) for i in range(len(STATES))]
    table = lambda rows, columns: np.array([[seen.get((r, c), 0) for c in columns] for r in rows], float)
    share = lambda counted: np.log((counted + 0.1) / (counted + 0.1).sum(axis=1, keepdims=True))
    chances = {}
    for kind in ("marker", "after", "line"):
        values = sorted({c for _, c in seen if c.startswith(kind + " ")}) + [f"{kind} {UNSEEN}"]
        chances |= dict(zip(values, share(table(states, values)).T))
    return Model(share(table(["start"], states))[0], share(table(states, states)), chances)


def turns(model: Model, text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn, without its marker."""
    lines = text.split("\n") if text else []
    found: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, model.states(lines)):
        role, opens = STATES[state]
        if opens or not found or found[-1][0] != role:
            found.append((role, [marker(line)[1]]))
        else:
            found[-1][1].append(line)
    return [(role, "\n".join(part).strip()) for role, part in found]


def format_chats(transcripts: DataFrame, model: Model, keep: tuple[str, ...]) -> DataFrame:
    """Each transcript's ``roles``, ``n_turns`` and ``chat``, its turns in canonical form.

    ``transcripts`` has ``text``; null and empty ones have no turns.  ``keep`` lists
    the columns to pass on.
    """
    sent = transcripts.sparkSession.sparkContext.broadcast(model)

    def start():
        def read(text):
            found = turns(sent.value, text)
            return [r for r, _ in found], len(found), "".join(TURN.format(role=r, text=t) for r, t in found)

        return read

    return map_texts(transcripts, start, "roles array<string>, n_turns bigint, chat string", keep)
