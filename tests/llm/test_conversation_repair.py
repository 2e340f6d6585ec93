"""Cheapest repairs against trying out every edit, and long conversations in many pieces. All conversations are made up."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

from paddock.llm import conversation_repair

NAMES = {"s": "system", "u": "user", "a": "assistant"}


def plain_report(rows):
    """The expected report of one conversation, by a plain search over all edits from left to right."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(at, done, inserted=0):
        """Cost, audit and turns of the cheapest way on, with ``done`` the last role that stands ('' at the start)."""
        after = {"": "su", "s": "u", "u": "a", "a": "u"}[done]
        own = after[-1]
        found = [(0, "", ())] if at == len(rows) and done in ("", "a") else []
        if inserted < 3:
            cost, audit, turns = best(at, own, inserted + 1)
            found.append((2 + cost, "I" + audit, ((NAMES[own], ""), *turns)))
        if at < len(rows):
            _, role, text = rows[at]
            cost, audit, turns = best(at + 1, done)
            found.append((3 + cost, "D" + audit, turns))
            if faults[at] in (None, "truncated"):
                extra = faults[at] == "truncated"
                if role[:1] and role[:1] in after:
                    cost, audit, turns = best(at + 1, role[:1])
                    found.append((extra + cost, "K" + audit, ((role, text), *turns)))
                cost, audit, turns = best(at + 1, own)
                found.append((2 + extra + cost, "R" + audit, ((NAMES[own], text), *turns)))
        return min(found, default=(10**9, "", ()))

    for at, done in itertools.product(reversed(range(len(rows) + 1)), ("", "s", "u", "a")):
        best(at, done)  # from the end, so that no call goes deep
    cost, audit, turns = best(0, "")
    known = [t for t, _, _ in rows if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    text = "\n".join(f"{role}:{text}" for role, text in turns)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns


def compare(spark, rows, parts=4):
    frame = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, place string")
    found = conversation_repair.repair(frame.repartition(parts)).persist()
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.report(found).collect()}
    turns = {}
    for r in conversation_repair.repaired_turns(found).orderBy("place", "part").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    by_conv = {}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((turn, role or "", text or ""))
    assert got.keys() == by_conv.keys()
    for conv, own in by_conv.items():
        expected, left = plain_report(own)
        assert got[conv] == expected, (conv, own)
        assert turns.get(conv, []) == list(left)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in left))


def made_up_turns(seed, conversations, longest):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No", "  ", "", None, "Why?\n", "and then", "Done!"]
    for conv in range(conversations):
        for turn in range(rng.randint(1, longest)):
            text = rng.choice(texts) if rng.random() < 0.4 else f"Turn {turn} of {conv}" + rng.choice([".", ".", ""])
            yield conv if conv else None, None if rng.random() < 0.05 else turn + rng.choice([0, 0, 2]), rng.choice(roles), text


def test_same_as_trying_every_edit(spark):
    compare(spark, list(made_up_turns(3, 150, 7)))


def test_a_conversation_over_many_partitions(spark):
    rng = random.Random(8)
    long = [(5, i, rng.choice(["user", "assistant", "system"]), f"{i}" + rng.choice([".", ""])) for i in range(400)]
    copies = [(6, 1, "user", "Again.")] * 150 + [(6, 2, "assistant", "Again.")] * 150
    gone = [(7, i, "user", " ") for i in range(200)]
    compare(spark, long + copies + gone + list(made_up_turns(4, 10, 5)))


def test_costs_of_pieces_settle(spark):
    """Alternating turns in which one side's first role decides everything behind it."""
    turns = [(1, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(301)]
    compare(spark, turns)


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.report(conversation_repair.repair(empty)).count() == 0
