"""Conversation repair against a search over all edits; all chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from catalogmatch.llm.conversations import cheapest, span_cell
from catalogmatch.llm.jobs import conversation_report

SOUND = re.compile("(s?(ua)+)?")


def best_edits(turns: str) -> tuple[int, str]:
    """The cheapest repair by search: the frontier holds (cost, edits, turns done, roles so far)."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, done, roles = heapq.heappop(queue)
        if done == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        state = (done, roles[-1:], edits)
        if state in seen:
            continue
        seen.add(state)
        steps = []
        if len(roles) < 2 * len(turns) + 3 and edits[-2:] != "II":
            steps += [(2, "I", done, role) for role in "ua"]
        if done < len(turns):
            turn = turns[done]
            steps.append((3, "D", done + 1, ""))
            if turn != "x":
                extra = turn.isupper()
                steps.append((extra, "K", done + 1, turn.lower()))
                steps += [(2 + extra, "R", done + 1, role) for role in "ua"]
        for more, edit, now, role in steps:
            after = roles + role
            if re.fullmatch("s?(ua)*u?", after):
                heapq.heappush(queue, (cost + more, edits + edit, now, after))
    raise AssertionError(turns)


def test_cells_hold_the_cheapest_repair():
    rng = random.Random(4)
    for _ in range(1500):
        turns = "".join(rng.choices("suaoUAxSO", (2, 6, 6, 1, 2, 2, 2, 1, 1), k=rng.randrange(1, 8)))
        assert cheapest(span_cell(turns)) == best_edits(turns), turns


def plain_report(rows: list[tuple]) -> tuple:
    """The report of one conversation, step by step."""
    rows = sorted(((t is not None, t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0], r[1] or 0, *r[2:]))
    seen, letters, counts = set(), "", {"b": 0, "d": 0, "t": 0}
    for _, _, role, text in rows:
        shown = text.strip(" \t\n\r\v\f")
        fault = "b" if not shown else "d" if (role, text) in seen else "t" if shown[-1] not in ".!?" else ""
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += "x" if fault in ("b", "d") else letter.upper() if fault else letter
    cost, edits = best_edits(letters)
    numbers = [r[1] for r in rows if r[0]]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[2][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    out, left = [], list(rows)
    system = len(edits.replace("D", "")) % 2
    for edit in edits:
        role, text = left.pop(0)[2:] if edit != "I" else ("", "")
        if edit != "D":
            out.append((role if edit == "K" else "assistant" if (len(out) - system) % 2 else "user") + ":" + text)
    return gaps, counts["b"], counts["d"], counts["t"], illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_reports_equal_a_step_by_step_repair(spark):
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        for _ in range(rng.randrange(1, 7)):
            turn = rng.choice([None, 0, 1, 2, 3, 255, 256, 700])
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "system", "tool", None, "", "User"]), rng.choice(["Hi.", "Go on", "Why? ", " \n", "", None, "é!", "Done.\n"])))
    rows += [(None, 3, "user", "Hi."), (None, 4, "assistant", "Yes.")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, `a.b` int")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_report(frame).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv in got:
        assert got[conv] == plain_report([r[1:] for r in rows if r[0] == conv]), conv
    assert conversation_report(frame.limit(0)).count() == 0


def test_a_long_conversation(spark):
    turns = [(7, n, ("user", "assistant")[n % 2], f"Line {n}.") for n in range(3001) if n != 1500]
    row = conversation_report(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 4)
    assert row.audit == "K" * 1500 + "I" + "K" * 1500 + "I"
