"""Conversation repair against a search over all prefixes. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from regionlens.llm import conversations
from regionlens.llm.conversations import digest_conversations, repair_conversations

NAMES = {"u": "user", "a": "assistant"}


def _plain_repair(turns):
    """Follow every repair turn by turn, keeping the best one for each last role."""
    faults, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    after = {"": "us", "s": "u", "u": "a", "a": "u"}

    def best(options):
        found = {}
        for last, option in options:
            if last not in found or option[:2] < found[last][:2]:
                found[last] = option
        return found

    def insert(states):
        for _ in range(3):
            states = best([*states.items(), *((new, (cost + 3, edits + "I", (*lines, NAMES[new] + ":")))
                           for last, (cost, edits, lines) in states.items() for new in after[last] if new in NAMES)])
        return states

    states = insert({"": (0, "", ())})
    for (_, role, text), fault in zip(turns, faults):
        options = []
        for last, (cost, edits, lines) in states.items():
            options.append((last, (cost + 4, edits + "D", lines)))
            for new in after[last] if fault in (None, "truncated") else ():
                extra = 3 if fault else 0
                if role[:1] == new:
                    options.append((new, (cost + extra, edits + "K", (*lines, f"{role}:{text}"))))
                elif new in NAMES:
                    options.append((new, (cost + extra + 3, edits + "R", (*lines, f"{NAMES[new]}:{text}"))))
        states = insert(best(options))
    cost, edits, lines = min((states[last] for last in ("", "a") if last in states), key=lambda s: s[:2])
    numbers = [t for t, _, _ in turns if t is not None]
    initials = [role[:1] or " " for _, role, _ in turns]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits, "sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None}


def _check(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "0 as row", "'x' as piece")
    found, repaired = repair_conversations(turns.repartition(4))
    got = {r["conv_id"]: r.asDict() for r in found.collect()}
    hashes = {r["conv_id"]: r["sha256"] for r in digest_conversations(repaired).collect()}
    groups = defaultdict(list)
    for conv_id, turn, role, text in rows:
        groups[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    assert set(got) == set(groups)
    for conv_id, group in groups.items():
        group.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        assert got[conv_id] | {"sha256": hashes.get(conv_id)} == {"conv_id": conv_id} | _plain_repair(group)
    return repaired


def test_repairs_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_BITS", 2)      # pieces of four turns
    rng = random.Random(8)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "User", "", None]
    rows = [(conv_id, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(["Yes.", "No", "Why?\n", " \t", "", None, f"{i}!", f"{i}. "]))
            for conv_id in [*range(60), None] for i in range(rng.randrange(1, 14))]
    _check(spark, rows)


def test_one_long_conversation_and_a_sound_one(spark):
    rng = random.Random(5)
    long = [(1, i, rng.choice(["user", "assistant"]), f"{i}.") for i in range(9000)]
    sound = [(2, 0, "system", "Be kind."), (2, 1, "user", "Hello!"), (2, 2, "assistant", "Hi.")]
    repaired = _check(spark, long + sound)
    assert [tuple(r) for r in repaired.where("conv_id = 2").orderBy("place").collect()] == [
        (2, i + 1, role, text) for i, (_, _, role, text) in enumerate(sound)]


def test_no_conversations(spark):
    found, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.count() == repaired.count() == digest_conversations(repaired).count() == 0
