"""Conversation repair against all edit sequences. The conversations are made up for the tests."""

import random
import re
from hashlib import sha256

import pytest

from opsframe.llm import chat_repair
from opsframe.llm.chat_repair import audit_conversations, repair_conversations

WHITE = " \t\n\x0b\x0c\r"


def plain_repair(turns):
    """Counts, cost, audit and repaired lines by keeping every state's best edits, text by text."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults, seen = [], set()
    for _, role, text in turns:
        body = (text or "").rstrip(WHITE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else
                      "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [(role or "")[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    # A repaired sequence so far, as initials, shortened to what decides the next turn.
    legal = re.compile("s?(ua)*u?")

    def add(ways, initials, cost, audit, lines):
        if not legal.fullmatch(initials):
            return
        state = initials if len(initials) < 2 else "pua"[-1 if initials[-1] == "a" else -2:][:1] + initials[-1]
        if state not in ways or (cost, audit) < ways[state][:2]:
            ways[state] = (cost, audit, lines, initials)

    def with_inserts(ways):
        for _ in range(4):
            for cost, audit, lines, initials in list(ways.values()):
                for role in ("user", "assistant"):
                    add(ways, initials + role[0], cost + 2, audit + "I", lines + [role + ":"])
        return ways

    ways = with_inserts({"": (0, "", [], "")})
    for (_, role, text), fault in zip(turns, faults):
        after = {}
        for cost, audit, lines, initials in ways.values():
            add(after, initials, cost + 3, audit + "D", lines)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role:
                    add(after, initials + role[0], cost + extra, audit + "K", lines + [f"{role}:{text}"])
                for new in ("user", "assistant"):
                    add(after, initials + new[0], cost + extra + 2, audit + "R", lines + [f"{new}:{text}"])
        ways = with_inserts(after)
    ends = [w for w in ways.values() if re.fullmatch("(s?(ua)+)?", w[3])]
    cost, audit, lines, _ = min(ends)
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns(rng, n):
    return [(rng.choice([None, i, i, i, i + 1]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             rng.choice([None, "", " \n", "Yes.", "No", f"Line {i}.", f"Line {i}! ", f"Part {i}", "é?"])) for i in range(n)]


@pytest.mark.parametrize("chunk_bits", [14, 1])
def test_repair_is_the_cheapest_and_least(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(chat_repair, "CHUNK_BITS", chunk_bits)
    rng = random.Random(chunk_bits)
    chats = {i: made_up_turns(rng, rng.choice([1, 2, 3, 5, 9, 30])) for i in range(60)}
    chats[None] = made_up_turns(rng, 4)
    rows = [(i, *turn, "x") for i, turns in chats.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string")
    ids = spark.createDataFrame([(i,) for i in [*chats, 99, 99]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in audit_conversations(turns, ids).collect()}
    assert found.pop(99) == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert found == {i: plain_repair(turns) for i, turns in chats.items()}


def test_long_conversation_with_many_copies(spark, monkeypatch):
    monkeypatch.setattr(chat_repair, "CHUNK_BITS", 5)
    turns = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1500) if i % 97] + [(7, "user", "Again.")] * 400
    rows = spark.createDataFrame([(1, *t) for t in turns], "conv_id long, turn int, role string, text string")
    assert tuple(audit_conversations(rows).first())[1:] == plain_repair(turns)


def test_no_rows(spark):
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    repair = repair_conversations(rows)
    assert repair.audits.count() == repair.turns.count() == 0
