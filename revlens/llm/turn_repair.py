"""Repairs conversations whose turns are missing, empty, repeated, cut short or out of order.

Every turn becomes one letter, its signature: what its role starts with, and its
first fault.  A conversation is then a short string, and many conversations end
alike.  The strings are sorted from their ends, so that the automaton that accepts
them all can be walked one branch at a time: a node stands for everything that may
still follow a turn.  The least cost from a node to a well-formed end, and the
edit that begins it, are worked out once for each node and grammar state, and
serve all conversations that share the ending.

A well-formed conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Edits and their costs: Keep 0; Rerole to user or
assistant 3; Delete 4; Insert an empty user or assistant turn 3.  Blank turns and
duplicates must go; keeping a turn that was cut short costs 3 more.  Equally cheap
repairs are told apart by the edits' initials, the smallest string first.

Turns are ordered by number (null first), then role and text, null as one blank.  A role counts by its first
letter, so an empty one fits nowhere.  All turns of a conversation pass through one
task, in order and without being gathered there: it keeps a letter for each turn.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import islice, pairwise, starmap

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import stored

#: Anything but the six ASCII white-space characters.
VISIBLE = r"[^\x20\x09-\x0D]"
#: Letters for the roles s(ystem), u(ser), a(ssistant) and others, in a row for each fault.
SOUND, CUT_SHORT, BLANK, DUPLICATE = "suax", "SUAX", "bcde", "BCDE"
ROLE_OF = {letter: "suax"[i % 4] for i, letter in enumerate(SOUND + CUT_SHORT + BLANK + DUPLICATE)}
ROLES = {"u": "user", "a": "assistant"}
#: Grammar states: what may follow. At the start also an end or a system turn; after an answer also an end.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ANSWER = range(4)
NEXT = [{"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ANSWER}, {"u": AFTER_USER}]
WANTED = ["u", "u", "a", "u"]
ENDS = (START, AFTER_ANSWER)
REROLE, DELETE, INSERT, KEEP_CUT_SHORT = 3, 4, 3, 3

#: For each state: least cost, initial of the first edit, next state, and whether the turn is used up.
Node = list[tuple[int, str, int, bool]]


def _with_inserts(choices: list[tuple[int, str, int, bool] | None]) -> Node:
    """Let every state also insert the turn it wants; no state is more than three inserts from another."""
    for _ in range(3):
        for state, wanted in enumerate(WANTED):
            after = NEXT[state][wanted]
            if choices[after] is not None:
                insert = (INSERT + choices[after][0], "I", after, False)
                choices[state] = insert if choices[state] is None else min(choices[state], insert)
    return choices


END: Node = _with_inserts([(0, "", state, True) if state in ENDS else None for state in range(4)])


def node_before(letter: str, following: Node) -> Node:
    """The node of a turn with this signature, before the turns of ``following``."""
    role, extra = ROLE_OF[letter], KEEP_CUT_SHORT if letter in CUT_SHORT else 0
    choices = []
    for state, wanted in enumerate(WANTED):
        best = (DELETE + following[state][0], "D", state, True)
        if letter not in BLANK + DUPLICATE:
            rerole = NEXT[state][wanted]
            best = min(best, (REROLE + extra + following[rerole][0], "R", rerole, True))
            if role in NEXT[state]:
                keep = NEXT[state][role]
                best = min(best, (extra + following[keep][0], "K", keep, True))
        choices.append(best)
    return _with_inserts(choices)


def repairs(backward: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """Each signature string, given from its end, with its least cost and its edits; sorted ones share the most nodes."""
    nodes, before = [END], ""
    for letters in backward:
        shared = len(os.path.commonprefix([letters, before]))
        del nodes[shared + 1 :]
        for letter in letters[shared:]:
            nodes.append(node_before(letter, nodes[-1]))
        before = letters
        state, at, edits = START, len(letters), []
        while at or state not in ENDS:
            _, edit, state, used = nodes[at][state]
            edits.append(edit)
            at -= used
        yield letters, nodes[-1][START][0], "".join(edits)


def judged(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and the signature ``letter`` of every turn; null roles and texts become one blank."""
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    rows = rows.withColumn("copy", F.row_number().over(same) > 1)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    of = lambda letters: F.substring(F.lit(letters), role, F.lit(1))
    whole = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(~F.col("text").rlike(VISIBLE), of(BLANK)).when(F.col("copy"), of(DUPLICATE)).when(~whole, of(CUT_SHORT)).otherwise(of(SOUND))
    return rows.select("conv_id", "turn", "role", "text", fault.alias("letter"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def signatures(rows: DataFrame) -> DataFrame:
    """One row for each conversation: its letters from last to first, and the gaps in its turn numbers."""

    def strings(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, letters, numbers = None, [], [None, None, 0]
        row = lambda: {"conv_id": conversation, "backward": "".join(reversed(letters)), "gaps": _gaps(*numbers)}
        for part in parts:
            done = []
            for conv, turn, letter in zip(*(part[name].to_pylist() for name in ("conv_id", "turn", "letter"))):
                if conv != conversation:
                    if letters:
                        done.append(row())
                    conversation, letters, numbers = conv, [], [None, None, 0]
                letters.append(letter)
                if turn is not None and turn != numbers[1]:
                    numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
            yield pa.RecordBatch.from_pylist(done, schema)
        if letters:
            yield pa.RecordBatch.from_pylist([row()], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("backward", pa.string()), ("gaps", pa.int64())])
    ordered = _in_order(rows).select("conv_id", "turn", "letter")
    return ordered.mapInArrow(strings, "conv_id long, backward string, gaps long")


def _gaps(first: int | None, last: int | None, distinct: int) -> int:
    return 0 if first is None else last - first + 1 - distinct


def solved(strings: DataFrame) -> DataFrame:
    """Faults, cost and audit of every distinct signature string; neighbours in the sorted order share their nodes."""
    fields = {"backward": pa.string()} | dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()) | {"audit": pa.string()}

    def row(letters: str, cost: int, audit: str) -> dict[str, object]:
        count = lambda kind: sum(map(letters.count, kind))
        roles = "".join(ROLE_OF[x] for x in reversed(letters))
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, pairwise(roles)))
        return dict(zip(fields, (letters, count(BLANK), count(DUPLICATE), count(CUT_SHORT), illegal, cost, audit)))

    def solve(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = starmap(row, repairs(string for part in parts for string in part["backward"].to_pylist()))
        while some := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(some, pa.schema(fields))

    ordered = strings.select("backward").distinct().repartitionByRange("backward").sortWithinPartitions("backward")
    return ordered.mapInArrow(solve, "backward string, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


class Repair:
    """Follows the edits of one conversation and digests what they leave of it, turn by turn."""

    def __init__(self, audit: str):
        self.edits, self.state, self.digest, self.mark = iter(audit), START, hashlib.sha256(), ""

    def _write(self, role: str, text: str, initial: str) -> None:
        self.digest.update(f"{self.mark}{role}:{text}".encode())
        self.state, self.mark = NEXT[self.state][initial], "\n"

    def turn(self, role: str, text: str) -> None:
        """Apply the edits up to the one that uses this turn."""
        edit = next(self.edits)
        while edit == "I":
            self._write(ROLES[WANTED[self.state]], "", WANTED[self.state])
            edit = next(self.edits)
        if edit == "K":
            self._write(role, text, role[0])
        elif edit == "R":
            self._write(ROLES[WANTED[self.state]], text, WANTED[self.state])

    def end(self) -> str:
        for _ in self.edits:
            self._write(ROLES[WANTED[self.state]], "", WANTED[self.state])
        return self.digest.hexdigest()


def repaired_digests(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns written ``role:text`` on lines of their own.

    The edits come first in each conversation's rows, so its turns can stream by.
    """

    def digests(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, repair = None, None
        for part in parts:
            done = []
            for conv, is_turn, role, text in zip(*(part[name].to_pylist() for name in ("conv_id", "is_turn", "role", "text"))):
                if is_turn:
                    repair.turn(role, text)
                    continue
                if repair:
                    done.append({"conv_id": conversation, "repaired_sha256": repair.end()})
                conversation, repair = conv, Repair(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if repair:
            yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "repaired_sha256": repair.end()}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    edits = audits.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = edits.union(rows.select("conv_id", F.lit(True), "turn", "role", "text"))
    return _in_order(both, "is_turn").mapInArrow(digests, "conv_id long, repaired_sha256 string")


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``gaps`` counts the missing turn numbers.
    ``conversations`` may name more ``conv_id`` values: those without turns are whole and empty.
    """
    rows = stored(judged(turns))
    found = stored(signatures(rows))
    audits = found.join(solved(found), "backward").drop("backward")
    result = stored(audits)
    result = result.join(repaired_digests(rows, result).withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
        result = every.join(result, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("conv_id").withColumnRenamed("id", "conv_id")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return result.select(
        "conv_id",
        *(F.coalesce(F.col(name), F.lit(0)).alias(name) for name in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
