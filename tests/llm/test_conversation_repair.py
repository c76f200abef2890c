"""Conversation repair against all edits of short conversations, and against a plain walk over longer ones."""

import hashlib
import random
import re
from itertools import product

import pytest

from martlens.llm import conversation_repair as cr

INSERTS = ["", "u", "a", "ua", "au", "uu", "aa"]


def every_repair(turns):
    """Cheapest cost and least audit of turns (role letter, fault), from all edits with up to two inserts a gap."""
    best = None
    ways = []
    for role, fault in turns:
        own = [("D", "", 2)]
        if fault not in (cr.BLANK, cr.DUPLICATE):
            extra = 5 * (fault == cr.TRUNCATED)
            own += [("K", role, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        ways.append(own)
    for gaps in product(INSERTS, repeat=len(turns) + 1):
        price = 5 * sum(map(len, gaps))
        if best and price > best[0]:
            continue
        for chosen in product(*ways):
            roles, audit = gaps[0], "I" * len(gaps[0])
            for (letter, role, _), gap in zip(chosen, gaps[1:]):
                roles, audit = roles + role + gap, audit + letter + "I" * len(gap)
            if re.fullmatch("(s?(ua)+)?", roles):
                found = (price + sum(c[2] for c in chosen), audit)
                best = min(best or found, found)
    return best


def cost_of(codes, edits):
    letters = "".join(edits)
    stays = sum(code // 4 == cr.TRUNCATED and "D" not in edit for code, edit in zip(codes, edits))
    return sum({"K": 0, "R": 1, "D": 2, "I": 5}[x] for x in letters) + 5 * stays


def test_short_conversations_get_the_cheapest_repair():
    choose = random.Random(5)
    cases = [[(r, f)] for r in range(4) for f in range(4)] + [[(choose.randrange(4), choose.choice([0, 0, 0, 1, 2, 3])) for _ in range(n)] for n in (2, 3) for _ in range(40)]
    for case in cases:
        codes = bytes(4 * fault + role for role, fault in case)
        edits, _ = cr.repair(codes)
        assert (cost_of(codes, edits), "".join(edits)) == every_repair([("sua-"[r], f) for r, f in case]), case


def plain_audit(codes):
    """Cheapest audit of a conversation, keeping the whole audit of every state."""
    best = {cr.START: (0, "")}
    for step in [*(cr.STEPS[c] for c in codes), cr.CLOSE]:
        found = {}
        for start, (cost, audit) in best.items():
            for end, (more, edits) in enumerate(step[start]):
                if more < cr.NEVER:
                    found[end] = min(found.get(end, (cr.NEVER, "")), (cost + more, audit + edits))
        best = found
    return best[cr.ASSISTANT]


def sha(lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def plain_report(rows):
    """Report of one conversation's rows (turn, role, text)."""
    rows = [(turn, *(" " if x is None else x for x in rest)) for turn, *rest in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen, codes, turns = [], set(), [], [r[0] for r in rows if r[0] is not None]
    rows = [r[1:] for r in rows]
    for role, text in rows:
        shown = text.strip(cr.BLANKS)
        fault = 1 if not shown else 2 if (role, text) in seen else 3 if shown[-1] not in ".!?" else 0
        seen.add((role, text))
        faults.append(fault)
        codes.append(4 * fault + ("sua".find(role[0]) % 4 if role else 3))
    cost, audit = plain_audit(codes)
    lines, at = [], 0
    for letter in audit:
        before = lines[-1].split(":")[0] if lines else ""
        role = "assistant" if before == "user" else "user"
        if letter == "I":
            lines.append(f"{role}:")
            continue
        own, text = rows[at]
        at += 1
        if letter != "D":
            lines.append(f"{own if letter == 'K' else role}:{text}")
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, *(faults.count(k) for k in (1, 2, 3)), illegal, cost, audit, sha(lines)


@pytest.mark.parametrize("block_turns", [5, 4096])
def test_reports_of_whole_conversations(spark, block_turns):
    # Made-up turns with missing numbers, unknown roles, repeats and unfinished sentences.
    choose = random.Random(8)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why", "", None, " \n", "So?\t", "Fine. ", "And.. then"]
    rows = [
        (key, choose.choice([None, *range(length * 2)]), choose.choice(roles), choose.choice(texts) if choose.random() < 0.5 else f"Turn {choose.randrange(999)}.")
        for key, length in enumerate([1, 2, 3, 5, 8, 13, 300] * 4) for _ in range(length)
    ]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, (None, 1, "user", "Hi.")]], "conv_id long, turn long, role string, text string, place string")
    repaired = cr.repair_conversations(table, block_turns).persist()
    got = {r.conv_id: tuple(r)[1:] for r in cr.conversation_reports(repaired).collect()}
    assert got == {key: plain_report([r[1:] for r in rows if r[0] == key]) for key in {r[0] for r in rows}}
    turns = cr.repaired_turns(repaired).orderBy("conv_id", "place", "step").collect()
    for key in (5, 6):
        assert sha([f"{t.role}:{t.text}" for t in turns if t.conv_id == key]) == got[key][-1]


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cr.conversation_reports(cr.repair_conversations(empty)).collect() == []
