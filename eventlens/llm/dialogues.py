"""Repair of conversations: turns out of order, blank, repeated or cut off.

A conversation is sound if its roles are an optional ``system`` and then pairs of ``user`` and
``assistant``.  Each turn is kept, given another role or deleted, and turns without text can be
inserted, at the least total cost (``COSTS``).

What the rest of a conversation costs depends only on the faults and roles that are still to come.
So every conversation is written as a *signature*, one letter for each turn, and signatures are
sorted from their ends: those next to each other then share their endings, which are the nodes of
an automaton that grows from the end.  The least cost and the best edit of each node, for each state of
the grammar, is computed once, however many conversations pass through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.merkle import row_digest
from eventlens.llm.scratch import written

#: Anything but white space, and a finished last sentence.
VISIBLE, FINISHED = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*$"
COSTS = {"delete": 2, "insert": 5, "keep": 0, "rerole": 1, "truncated": 5}
DELETE, INSERT, KEEP, REROLE = "DIKR"
#: A turn's letter: the first one of its role (``o`` for other roles), in upper case if the text is cut off, or
#: that of a fault for which it must go.
ROLES, BLANK, DUPLICATE = "sua", "b", "d"
#: States of the grammar: nothing so far, and after each role.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
NEEDED = "uuau"


class Endings:
    """Costs and edits of the endings of one signature after another; what they share is kept."""

    def __init__(self) -> None:
        self.letters, self.nodes = "", [self._node(None, None)]
        self.last = self._walk()

    def _node(self, letter: str | None, rest: list[tuple[int, str]] | None) -> list[tuple[int, str]]:
        """For each state, the least cost from here to the end and the first edit; of equally good ones the
        first by letter.  No state has two edits with the same letter, so this gives the least sequence."""
        found = []
        for state in range(4):
            options = []
            if letter is None:
                options = [(0, "")] if state in (EMPTY, ASSISTANT) else []
            else:
                options.append((COSTS["delete"] + rest[state][0], DELETE))
                if letter not in (BLANK, DUPLICATE):
                    cut = COSTS["truncated"] * letter.isupper()
                    if letter.lower() in AFTER[state]:
                        options.append((cut + COSTS["keep"] + rest[AFTER[state][letter.lower()]][0], KEEP))
                    options.append((cut + COSTS["rerole"] + rest[AFTER[state][NEEDED[state]]][0], REROLE))
            found.append(min(options, default=(1 << 60, "")))
        while True:  # inserted turns lead from state to state; two of them reach any
            better = [min(own, (COSTS["insert"] + found[AFTER[s][NEEDED[s]]][0], INSERT)) for s, own in enumerate(found)]
            if better == found:
                return found
            found = better

    def audit(self, backwards: str) -> tuple[int, str]:
        """The least cost of a signature, given from its end, and the edits in order."""
        if backwards == self.letters:
            return self.last
        shared, most = 0, min(len(backwards), len(self.letters))
        while shared < most:  # the longest common ending, found by halves
            middle = (shared + most + 1) // 2
            shared, most = (middle, most) if backwards[:middle] == self.letters[:middle] else (shared, middle - 1)
        del self.nodes[shared + 1:]
        for letter in backwards[shared:]:
            self.nodes.append(self._node(letter, self.nodes[-1]))
        self.letters = backwards
        self.last = self._walk()
        return self.last

    def _walk(self) -> tuple[int, str]:
        state, left, edits = EMPTY, len(self.letters), []
        while edit := self.nodes[left][state][1]:
            edits.append(edit)
            state = _next(state, edit, self.letters[left - 1] if edit != INSERT else "")
            left -= edit != INSERT
        return self.nodes[-1][EMPTY][0], "".join(edits)


def _next(state: int, edit: str, letter: str) -> int:
    """The state of the grammar after an edit of a turn."""
    if edit == DELETE:
        return state
    return AFTER[state][letter.lower() if edit == KEEP else NEEDED[state]]


def repaired_turns(letters: str, edits: str) -> tuple[list[int], list[str | None]]:
    """For each turn of the repaired conversation, the one it was (-1 if it is inserted) and its new role (null
    if it keeps its own)."""
    state, turn, places, roles = EMPTY, 0, [], []
    for edit in edits:
        if edit != DELETE:
            places.append(-1 if edit == INSERT else turn)
            roles.append(None if edit == KEEP else {"u": "user", "a": "assistant"}[NEEDED[state]])
        state = _next(state, edit, letters[turn] if edit != INSERT else "")
        turn += edit != INSERT
    return places, roles


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and the cheapest repair, and the repaired conversations.

    ``turns`` has ``conv_id``, ``turn`` (a number), ``role`` and ``text``.  Turns ascend by number, those without
    one first; those with the same number by role and then by a digest of their texts.  A null text is blank; a
    null or unknown role can't be kept.  A turn has one fault at most: it is blank, or a conversation has its role
    and text before, or its text does not end in a full stop, question or exclamation mark.

    The first result has for each ``conv_id`` the numbers that are missing between its turns (``gaps``), how many
    turns are ``blank``, ``duplicate`` and ``truncated``, how many follow a turn that they may not (``illegal``),
    the ``cost`` of the repair and its edits in order (``audit``; of equally cheap ones, the first in the
    alphabet).  The second has the repaired turns: ``conv_id, position, role, text``.  Rows without a ``conv_id`` are one
    conversation.  Other columns are ignored.  An empty table gives empty results.
    """
    said, own = row_digest("conv_id", "role", "text"), ["conv_id", "turn", "role", "text", "said"]
    order = own[:3] + ["said"]
    rows = turns.withColumn("said", said).select(*own).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(rows.withColumn("at", F.monotonically_increasing_id()), "turns")
    report = written(_with_audit(written(_signatures(rows), "signatures")), "audits")
    numbers = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    same = report["conv_id"].eqNullSafe(numbers["conv_id"])
    summary = report.join(numbers, same).select(
        report["conv_id"], F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    new = report.select("conv_id", F.posexplode("repaired").alias("position", "turn")).select(
        "conv_id", "position", F.col("turn.at").alias("at"), F.col("turn.role").alias("new_role"))
    kept = new.where("at >= 0").join(rows.select("at", "role", "text"), "at").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = new.where("at < 0").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return summary, kept.unionByName(inserted)


def _signatures(rows: DataFrame) -> DataFrame:
    """Each conversation's letters and roles in order, and in which runs of rows its turns are."""
    firsts = rows.groupBy("said").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select("said", "first")
    role = F.when(F.substring("role", 1, 1).isin(*ROLES), F.substring("role", 1, 1)).otherwise("o")
    letter = (F.when(~F.coalesce(F.col("text").rlike(VISIBLE), F.lit(False)), BLANK).when(F.col("at") > F.col("first"), DUPLICATE)
              .when(~F.col("text").rlike(FINISHED), F.upper(role)).otherwise(role))
    turns = rows.join(firsts, "said", "left").select("conv_id", "at", letter.alias("letter"), role.alias("role"))

    def text(field: str, items: Column) -> Column:
        return F.array_join(F.transform(items, lambda x: x[field]), "")

    # a conversation of any length is gathered in runs, which are no longer than the parts it was sorted in
    listed = F.array_sort(F.collect_list(F.struct("at", "letter", "role")))
    runs = turns.groupBy("conv_id", F.shiftright("at", 33)).agg(listed.alias("t")).select(
        "conv_id", F.col("t")[0]["at"].alias("at"), text("letter", F.col("t")).alias("letters"), text("role", F.col("t")).alias("roles"))
    return runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "letters", "roles"))).alias("r")).select(
        "conv_id", text("letters", F.col("r")).alias("letters"), text("roles", F.col("r")).alias("roles"),
        F.transform("r", lambda x: F.struct(x["at"].alias("at"), F.length(x["letters"]).alias("n"))).alias("runs"))


def _with_audit(signatures: DataFrame) -> DataFrame:
    """Counts of faults, the cheapest repair and where its turns come from, for every conversation."""
    count = lambda pattern, of="letters": F.regexp_count(of, F.lit(pattern)).cast("long")
    keyed = signatures.select(
        "conv_id", F.reverse("letters").alias("backwards"), "runs", count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"),
        count("[SUAO]").alias("truncated"), (F.length("roles") - 1 - count("(?=su|ua|au)", "roles")).cast("long").alias("illegal"))
    order = ["backwards", "conv_id"]
    names = ["conv_id", "blank", "duplicate", "truncated", "illegal"]
    turn = pa.struct([("at", pa.int64()), ("role", pa.string())])

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        for batch in batches:
            costs, audits, repaired = [], [], []
            for backwards, runs in zip(batch["backwards"].to_pylist(), batch["runs"].to_pylist()):
                cost, edits = endings.audit(backwards)
                at = np.concatenate([np.arange(r["at"], r["at"] + r["n"]) for r in runs] + [[-1]]).tolist()
                costs.append(cost)
                audits.append(edits)
                repaired.append([{"at": at[k], "role": role} for k, role in zip(*repaired_turns(backwards[::-1], edits))])
            yield pa.record_batch({**{n: batch[n] for n in names}, "cost": pa.array(costs, pa.int64()), "audit": pa.array(audits, pa.string()),
                                   "repaired": pa.array(repaired, pa.list_(turn))})

    kind = signatures.schema["conv_id"].dataType.simpleString()
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        audit, f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
               "repaired array<struct<at: long, role: string>>")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation, as lines of ``role:text`` in the order of ``position``.

    Lines are hashed as they come, so a conversation of any length takes no more memory than a batch of rows.
    """
    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if running is None or conv_id != current:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield _digests(done, batch.schema.field("conv_id").type)
        if running:
            yield _digests([(current, running.hexdigest())], batch.schema.field("conv_id").type)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(digest, f"conv_id {kind}, sha256 string")


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch({"conv_id": pa.array([r[0] for r in rows], kind), "sha256": pa.array([r[1] for r in rows], pa.string())})
