"""Chat transcripts as turns of known roles.

A transcript is lines of text, some of which begin with a speaker's marker
("User:", "### Assistant", "Q:", "<|im_start|>user"), while others go on or have lost theirs.  A
hidden Markov model has a state for the first and for the later lines of each
role.  Which role follows which, and how long the lines of a role are, is counted
on conversations with known roles; markers speak for their role.  The most likely
path (Viterbi) gives every line its role, and the turns are written in one form.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import map_slices, whole_text

ROLES = ("system", "user", "assistant")
# Names that transcripts give to each role.
NAMES = {"system": "system|instructions?|context",
         "user": "user|human|question|prompter|customer|q",
         "assistant": "assistant|ai|bot|answer|agent|model|a"}
# A heading or a start tag makes a name on a line of its own a marker.
MARKER = re.compile(r"^\s*(?:(?P<alone>#+|<\|im_start\|>)|[#*>\[<|-]+)?\s*(?:" + "|".join(f"(?P<{r}>{n})" for r, n in NAMES.items())
                    + r")\s*(?:[\]>|*]*\s*:[*]*|[\]>|]+|(?(alone)$|(?!)))\s*", re.IGNORECASE)
END = re.compile(r"<\|(?:im_)?end\|>\s*$")
LENGTHS = 6           # classes of line length, by powers of four
MARKED, WRONG, STRAY = 0.7, 0.01, 0.002   # first line has its marker, another's; a later line has one


class RoleModel:
    """Log probabilities of the states: role r begins (2r) or goes on (2r + 1)."""

    def __init__(self, follows: np.ndarray, lengths: np.ndarray, goes_on: np.ndarray):
        """Counts of role after role (row 3: first role), of line lengths by
        state, and of lines that go on and that don't by role."""
        first = np.log((follows + 0.5) / (follows + 0.5).sum(1, keepdims=True))
        on = np.log((goes_on + 0.5) / (goes_on + 0.5).sum(1, keepdims=True))
        self.start = np.full(6, -np.inf)
        self.start[::2] = first[3]
        self.step = np.full((6, 6), -np.inf)
        for r in range(3):
            for state in (2 * r, 2 * r + 1):
                self.step[state, ::2] = on[r, 1] + first[r]
                self.step[state, 2 * r + 1] = on[r, 0]
        self.length = np.log((lengths + 0.5) / (lengths + 0.5).sum(1, keepdims=True))
        self.marker = np.full((4, 6), np.log(STRAY))     # by the role a line names (3: none)
        self.marker[:3, ::2] = np.log(WRONG)
        self.marker[range(3), range(0, 6, 2)] = np.log(MARKED)
        self.marker[3] = np.log([1 - MARKED, 1 - 3 * STRAY] * 3)

    def states(self, named: list[int], length: list[int]) -> list[int]:
        """The most likely states of a transcript's lines."""
        seen = self.marker[named] + self.length[:, length].T
        score, back = self.start + seen[0], []
        for line in seen[1:]:
            ways = score[:, None] + self.step
            back.append(ways.argmax(0))
            score = ways.max(0) + line
        path = [int(score.argmax())]
        for best in reversed(back):
            path.append(int(best[path[-1]]))
        return path[::-1]


def _length_class(n):
    return np.minimum(np.log2(np.asarray(n) + 1) // 2, LENGTHS - 1).astype(int)


def learn_roles(turns: DataFrame) -> RoleModel:
    """Count the model on (conv_id, turn, role, text) of known roles.

    All turns count; only sums leave the tasks.  Turns of other roles are left
    out; without any turn, every role is as likely.
    """
    known = turns.where(F.col("role").isin(*ROLES))
    number = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")).cast("int") - 1
    known = known.select("conv_id", F.col("turn"), number.alias("role"), whole_text().alias("text"))
    follows, lengths, goes_on = np.zeros((4, 3)), np.zeros((6, LENGTHS)), np.zeros((3, 2))
    before = known.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("role").alias("before"))
    for r in known.join(before, ["conv_id", "turn"], "left").groupBy("before", "role").count().collect():
        follows[3 if r["before"] is None else r["before"], r["role"]] += r["count"]
    lines = known.select("role", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    size = F.least(F.floor(F.log2(F.length("line") + 1) / 2), F.lit(LENGTHS - 1)).cast("int")
    for r in lines.groupBy("role", (F.col("at") > 0).cast("int").alias("later"), size.alias("size")).count().collect():
        lengths[2 * r["role"] + r["later"], r["size"]] += r["count"]
        goes_on[r["role"], 1 - r["later"]] += r["count"]
    return RoleModel(follows, lengths, goes_on)


def read_turns(text: str, model: RoleModel) -> list[tuple[str, str]]:
    """(role, text) of the turns of a transcript, without markers and end tags."""
    lines = [END.sub("", x) for x in text.split("\n")]
    if not text.strip():
        return []
    marks = [MARKER.match(x) for x in lines]
    named = [ROLES.index(m.lastgroup) if m else 3 for m in marks]
    bare = [x[m.end():] if m else x for x, m in zip(lines, marks)]
    turns: list[tuple[str, list[str]]] = []
    for state, line, plain in zip(model.states(named, _length_class([len(x) for x in bare])), lines, bare):
        if state % 2 == 0:
            turns.append((ROLES[state // 2], [plain]))
        else:
            turns[-1][1].append(line)
    # A marker on a line of its own is no line of the turn.
    return [(role, "\n".join(x if x[0] or len(x) == 1 else x[1:])) for role, x in turns]


def write_chat(turns: list[tuple[str, str]]) -> str:
    """Turns in one form, which ``read_chat`` reads back: tags inside a text get a
    backslash."""
    return "".join(f"<|{role}|>\n" + re.sub(r"<(\\*)\|", r"<\\\1|", text) + "<|end|>\n" for role, text in turns)


def read_chat(chat: str) -> list[tuple[str, str]]:
    """The (role, text) that ``write_chat`` wrote."""
    return [(role, re.sub(r"<\\(\\*)\|", r"<\1|", text))
            for role, text in re.findall(r"<\|(\w+)\|>\n(.*?)<\|end\|>\n", chat, re.DOTALL)]


def format_chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """(conv_id, roles, turns, chat) of every transcript (conv_id, text).

    ``chat`` writes each turn as ``<|role|>``, a new line, its text and
    ``<|end|>`` (see ``write_chat``).  A missing or blank transcript has no turns and an empty chat.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            read = [read_turns(x.as_py(), shared.value) for x in batch.column(1)]
            return pa.record_batch(
                [batch.column(0), pa.array([[r for r, _ in x] for x in read], pa.list_(pa.string())),
                 pa.array([[t for _, t in x] for x in read], pa.list_(pa.string())),
                 pa.array([write_chat(x) for x in read], pa.string())],
                ["conv_id", "roles", "turns", "chat"])
        return step

    return map_slices(transcripts.select("conv_id", whole_text().alias("text")), make,
                      f"conv_id {transcripts.schema['conv_id'].dataType.simpleString()}, "
                      "roles array<string>, turns array<string>, chat string")
