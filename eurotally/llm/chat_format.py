"""Repair the order of roles in conversations at least cost, and render them.

A chat may open with one system turn, then user and assistant take turns. A
small automaton says which role may follow which. For every conversation dynamic
programming finds the cheapest way through it: keeping a turn is free; merging
it with the turn before, giving it another role, or inserting an empty turn
before it have a price.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROLES = ("system", "user", "assistant")
#: Roles that may follow each role; None is the start.
LEGAL = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, RELABEL, INSERT = 1.0, 3.0, 2.0
#: Turns after which decisions that no longer depend on later turns are given out.
SPAN = 256


def steps(last: str | None, role: str | None):
    """Ways to take a turn of ``role`` after ``last``: cost, new last role, action, inserted role."""
    for given in ROLES:
        cost = 0.0 if given == role else RELABEL if role in ROLES else RELABEL / 2
        action = "keep" if given == role else "relabel"
        if given in LEGAL[last]:
            yield cost, given, action, None
        for between in LEGAL[last]:
            if given in LEGAL[between] and between != "system":
                yield cost + INSERT, given, action, between
        if given == last:
            yield cost + MERGE, given, "merge", None


STEPS = {(last, role): list(steps(last, role)) for last in LEGAL for role in (*ROLES, None)}


class Repair:
    """The cheapest path to each last role of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.paths = {None: (0.0, None)}
        self.turns: list[tuple] = []
        self.message = -1

    def add(self, turn: tuple, role: str | None) -> None:
        best: dict = {}
        for last, (cost, path) in self.paths.items():
            for price, given, action, inserted in STEPS[last, role if role in ROLES else None]:
                if given not in best or cost + price < best[given][0]:
                    best[given] = (cost + price, (path, given, action, inserted))
        self.paths = best
        self.turns.append(turn)

    def settle(self, final: bool = False) -> list[tuple]:
        """Decisions that all remaining paths share; at the end those of the cheapest."""
        chains = []
        for _, path in ([min(self.paths.values(), key=lambda p: p[0])] if final else self.paths.values()):
            chain = []
            while path:
                path, *decision = path
                chain.append(tuple(decision))
            chains.append(chain[::-1])
        shared = next((i for i, made in enumerate(zip(*chains)) if len(set(made)) > 1), len(self.turns))
        rows = []
        for turn, (role, action, inserted) in zip(self.turns, chains[0][:shared]):
            self.message += (action != "merge") + (inserted is not None)
            rows.append((*turn, self.message, role, action, inserted))
        self.turns = self.turns[shared:]
        for (last, (cost, _)), chain in zip(list(self.paths.items()), chains):
            path = None
            for decision in chain[shared:]:
                path = (path, *decision)
            self.paths[last] = (cost, path)
        return rows


def repair_roles(turns: DataFrame) -> DataFrame:
    """Repair and render conversations (conv_id, turn, role, text).

    Returns a row per turn: conv_id, turn, message (number of the message it
    belongs to, from 0), role (repaired), action (keep, merge or relabel), inserted
    (role of an empty message put before it, or null) and rendered; the rendered
    parts of a conversation in order make up its text. ``<|`` inside a text is
    written ``<\\|``, so that it opens no turn. Turns are ordered by turn
    number, ties by role and text. Roles are compared in lower case without
    blanks; an unknown or null role takes the cheapest fitting one. Null text is
    empty. A conversation is read as a stream, whatever its length.
    """
    def run(batches):
        current, repair = object(), Repair()
        for batch in batches:
            rows = []
            for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != current:
                    rows += repair.settle(final=True)
                    current, repair = conv, Repair()
                repair.add((conv, turn, text), role)
                if len(repair.turns) % SPAN == 0:
                    rows += repair.settle()
            yield output(rows)
        yield output(repair.settle(final=True))

    fields = turns.select("conv_id", "turn").schema
    kinds = [fields[name].dataType.simpleString() for name in ("conv_id", "turn")]
    schema = (f"conv_id {kinds[0]}, turn {kinds[1]}, text string, message long, role string, action string, inserted string")
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def output(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    ordered = (turns.select("conv_id", "turn", F.lower(F.trim("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    empty = F.when(F.col("inserted").isNotNull(), F.concat(F.lit("<|"), "inserted", F.lit("|>\n\n"))).otherwise("")
    # One more backslash inside "<|", so that no text can open a turn; taking one away gives the text back.
    body = F.regexp_replace("text", r"<(\\*)\|", r"<\\$1|")
    head = F.when(F.col("action") == "merge", "").otherwise(F.concat(F.lit("<|"), "role", F.lit("|>\n")))
    return ordered.mapInArrow(run, schema).select(
        "conv_id", "turn", "message", "role", "action", "inserted", F.concat(empty, head, body, F.lit("\n")).alias("rendered"))
