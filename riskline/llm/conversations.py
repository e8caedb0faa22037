"""Repair of conversations: the cheapest edits that restore the order of roles.

A conversation should read: an optional system turn, then user and assistant turns by turns, or
nothing. Turns can be kept, given another role, deleted, or inserted without text.

The cheapest edits depend only on a conversation's signature, one letter a turn. All signatures
form an automaton that shares their common ends: sorted from the last letter backwards, each has
the longest possible end in common with the one before it. The cost to go and the best edits
from an automaton node and a grammar state on are worked out once, for all conversations with
that end (and again by the next task, where two tasks meet).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskline.llm.texts import stored

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Where the roles so far leave off: at the start, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that edited turns take next in each state, and the state after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: States that a kept turn leads to, by state and first letter of its role.
KEPT = {(START, "s"): SYSTEM} | {(state, role[0]): after for state, (role, after) in NEXT.items()}
#: Letter of turns that must be deleted; others have their role's first letter, upper case when truncated.
GONE = "x"
_OTHER = "o"

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]

Edits = tuple | None  # the first edit's letter, and the edits after it
Best = list[tuple[int, Edits]]  # cost to go and edits, for each grammar state


def _earlier(a: Edits, b: Edits) -> bool:
    """Whether edits ``a`` come before ``b`` in ASCII order; common ends are the same object."""
    while a is not b:
        if a is None or b is None:
            return a is None
        if a[0] != b[0]:
            return a[0] < b[0]
        a, b = a[1], b[1]
    return False


def _better(a: tuple[int, Edits], b: tuple[int, Edits] | None) -> bool:
    return b is None or a[0] < b[0] or (a[0] == b[0] and _earlier(a[1], b[1]))


def _with_inserts(best: list[tuple[int, Edits] | None]) -> Best:
    """``best`` where a state may also insert turns first; more than two never pay."""
    for _ in range(2):
        for state, (_, after) in NEXT.items():
            if best[after] is not None:
                new = (best[after][0] + INSERT, ("I", best[after][1]))
                if _better(new, best[state]):
                    best[state] = new
    return best


def _end() -> Best:
    return _with_inserts([(0, None), None, None, (0, None)])


def _before(letter: str, rest: Best) -> Best:
    """The node that has a turn of this letter before the turns of ``rest``."""
    best = []
    for state in range(4):
        options = [(rest[state][0] + DELETE, ("D", rest[state][1]))]
        if letter != GONE:
            extra = TRUNCATED * letter.isupper()
            cost, edits = rest[NEXT[state][1]]
            options.append((cost + RELABEL + extra, ("R", edits)))
            if (state, letter.lower()) in KEPT:
                cost, edits = rest[KEPT[state, letter.lower()]]
                options.append((cost + extra, ("K", edits)))
        least = options[0]
        for option in options[1:]:
            if _better(option, least):
                least = option
        best.append(least)
    return _with_inserts(best)


class SharedEnds:
    """Best edits of signatures that arrive sorted from their last letter backwards.

    Only the nodes on the way to the current signature are kept, one for each of its turns.
    """

    def __init__(self) -> None:
        self.ending, self.nodes = "", [_end()]

    def solve(self, signature: str) -> tuple[int, str]:
        """Cost of the cheapest edits, and their letters; of equal costs the first in ASCII order."""
        ending = signature[::-1]
        shared = 0
        for a, b in zip(ending, self.ending):
            if a != b:
                break
            shared += 1
        del self.nodes[shared + 1:]
        for letter in ending[shared:]:
            self.nodes.append(_before(letter, self.nodes[-1]))
        self.ending = ending
        cost, edits = self.nodes[-1][START]
        letters = []
        while edits is not None:
            letters.append(edits[0])
            edits = edits[1]
        return cost, "".join(letters)


def _signature(turns: list[int | None], roles: list[str], digests: list[bytes], lasts: list[str]) -> tuple:
    """The counts of ``COUNTS`` for one conversation, and its signature."""
    seen, letters = set(), []
    blank = duplicate = truncated = 0
    for role, digest, last in zip(roles, digests, lasts):
        letter = role[:1] if role[:1] in ("s", "u", "a") else _OTHER
        if not last:
            blank, letter = blank + 1, GONE
        elif (role, digest) in seen:
            duplicate, letter = duplicate + 1, GONE
        elif last not in ".!?":
            truncated, letter = truncated + 1, letter.upper()
        seen.add((role, digest))
        letters.append(letter)
    known = {t for t in turns if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return gaps, blank, duplicate, truncated, illegal, "".join(letters)


def edit_turns(edits: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    """The turns of a conversation after ``edits``, one letter each."""
    state, at, out = START, 0, []
    for edit in edits:
        role, after = NEXT[state]
        if edit == "K":
            role, after = roles[at], KEPT[state, roles[at][:1]]
        if edit != "D":
            out.append({"role": role, "text": "" if edit == "I" else texts[at]})
            state = after
        at += edit != "I"
    return out


def _turns(rows: DataFrame) -> DataFrame:
    """One row for each conversation, with its turns in order; a null role or text is empty."""
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def _map(df: DataFrame, kept: int, added: str, compute: Callable[..., list[tuple]]) -> DataFrame:
    """The first ``kept`` columns of ``df`` and the columns ``added``, computed from the lists of the others."""
    schema = StructType(df.schema.fields[:kept] + StructType.fromDDL(added).fields)
    types = [f.type for f in to_arrow_schema(schema)][kept:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver = SharedEnds()
        for batch in batches:
            found = [compute(solver, *row) for row in zip(*(c.to_pylist() for c in batch.columns[kept:]))]
            new = [pa.array([f[i] for f in found], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *new], schema.names)

    return df.mapInArrow(run, schema)


def find_faults(rows: DataFrame) -> DataFrame:
    """``conv_id``, the counts of ``COUNTS`` and the ``signature`` of each conversation.

    A turn counts once: as blank, else as a duplicate of an earlier turn's role and text, else as
    truncated, when it does not end with a full stop, exclamation or question mark. Gaps are turn
    numbers that are missing between the first and the last; illegal are neighbours out of order.
    """
    last = F.transform("turns", lambda t: F.right(F.rtrim(t["text"], F.lit(" \t\n\v\f\r")), F.lit(1)))
    digest = F.transform("turns", lambda t: F.unhex(F.md5(t["text"])))
    parts = _turns(rows).select("conv_id", "turns.turn", "turns.role", digest.alias("digest"), last.alias("last"))
    return _map(parts, 1, ", ".join(f"{c} long" for c in COUNTS) + ", signature string", lambda _, *turns: _signature(*turns))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Each conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) with its faults and its repair.

    ``turns`` holds the repaired roles and texts, ``audit`` the edits in order (K keep, R other
    role, D delete, I insert) and ``cost`` their cost. Blank and repeated turns are always deleted;
    a truncated turn that stays adds to the cost. Turns are taken by number, nulls first, and with
    equal numbers by role and text. Rows without a conversation are left out. A conversation comes
    back as one row, so it must fit into a task's memory. Further columns are ignored.
    """
    faults = stored(find_faults(rows), "conversation_faults")
    ordered = faults.select("conv_id", *COUNTS, "signature").orderBy(F.reverse("signature"), "conv_id")
    solved = stored(_map(ordered, 1 + len(COUNTS), "cost long, audit string", SharedEnds.solve), "conversation_edits")
    turns = _turns(rows).join(solved, "conv_id").select(
        "conv_id", *COUNTS, "cost", "audit", F.col("audit").alias("edits"), "turns.role", "turns.text")
    return _map(turns, 3 + len(COUNTS), "turns array<struct<role:string,text:string>>",
                lambda _, *turns: (edit_turns(*turns),))
