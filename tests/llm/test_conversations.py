"""All conversations here are made up for the tests."""

import heapq
import itertools
import random
import re

from riskline.llm.conversations import SharedEnds, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(letters):
    """The first of the cheapest edits, by trying all in order of their cost."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(letters) and last in ("", "a"):
            return cost, edits
        if (at, last, edits) in seen:
            continue
        seen.add((at, last, edits))
        role = AFTER[last][-1]
        heapq.heappush(heap, (cost + 3, edits + "I", at, role))
        if at < len(letters):
            extra = 3 * letters[at].isupper()
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if letters[at] != "x":
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, role))
                if letters[at].lower() in AFTER[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, letters[at].lower()))


def test_edits_are_the_first_of_the_cheapest():
    every = ["".join(p) for size in range(4) for p in itertools.product("suaoSUAOx", repeat=size)]
    longer = ["".join(random.Random(i).choices("suauaUAxo", k=i % 5 + 4)) for i in range(60)]
    solver = SharedEnds()
    for signature in sorted(every + longer, key=lambda s: s[::-1]):
        assert solver.solve(signature) == cheapest(signature), signature


def plain(rows):
    """Counts, edits and repaired turns of one conversation."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x, _ in rows))
    seen, letters, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = ("blank" if not words else "duplicate" if (role, text) in seen else
                 "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        if fault:
            counts[fault] += 1
    turns = {t for known, t, _, _ in rows if known}
    counts["gaps"] = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    counts["illegal"] = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest(letters)
    out, at, last = [], 0, ""
    for edit in audit:
        role = {"u": "user", "a": "assistant"}[AFTER[last][-1]]
        if edit == "K":
            role = rows[at][2]
        if edit != "D":
            out.append((role, "" if edit == "I" else rows[at][3]))
            last = role[0]
        at += edit != "I"
    return counts | {"cost": cost, "audit": audit}, out


def test_repair_equals_a_plain_version(spark):
    rng = random.Random(3)
    texts = ["Hello there.", "How are you?  ", "It stops in", "", " \n", None, "Fine!", "Ünd so ", "long. " * 5000]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 4, 7, 9])):
            number = rng.choice([turn, turn, turn, turn + 2, None])
            rows.append((conv, number, rng.choice(roles), rng.choice(texts), 1))
    rows += [(150, t, ("assistant", "user")[t % 2], f"Turn {t}.", 1) for t in range(1, 901)] + [(None, 1, "user", "Lost.", 1)]
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(got) == 151
    for conv, row in got.items():
        if conv < 150:
            counts, turns = plain([r for r in rows if r[0] == conv])
            assert {k: row[k] for k in counts} == counts
            assert [tuple(t) for t in row["turns"]] == turns
    assert (got[150]["audit"], got[150]["cost"], got[150]["illegal"]) == ("K" * 900, 0, 0)


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
