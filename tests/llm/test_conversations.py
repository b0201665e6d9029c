"""Chat repair against a search of all edits, and odd chats.  All chats here are made up for the tests."""

from __future__ import annotations

import heapq
import random

from aidledger.llm import conversations
from aidledger.llm.conversations import ASSISTANT, NEXT, OUTLINE, ROLES, START, USER, apply_audits, audit_conversations, audit_outline


def cheapest(outline: str) -> tuple[int, str]:
    """The best repair, by looking at whole audits in order of cost and alphabet."""
    best, heap = {}, [(0, "", 0, START)]
    while heap:
        cost, audit, at, state = heapq.heappop(heap)
        if (at, state) in best:
            continue
        best[at, state] = (cost, audit)
        other = ASSISTANT if state == USER else USER
        heapq.heappush(heap, (cost + 3, audit + "I", at, other))
        if at < len(outline):
            kind = next(k for k, letters in enumerate(OUTLINE) if outline[at] in letters)
            role = ROLES[OUTLINE[kind].index(outline[at])]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state))
            if kind < 2:
                heapq.heappush(heap, (cost + 3 + 3 * kind, audit + "R", at + 1, other))
                if state in NEXT[role]:
                    heapq.heappush(heap, (cost + 3 * kind, audit + "K", at + 1, NEXT[role][state]))
    return min(best[len(outline), s] for s in (START, ASSISTANT) if (len(outline), s) in best)


def test_audits_equal_a_search_of_all_edits(monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(conversations, "ROWS_BETWEEN_CUTS", 6)
    for _ in range(1500):
        letters = rng.choice(["suaxSUAX1234", "ua", "uuU1", "uaUA"])
        outline = "".join(rng.choice(letters) for _ in range(rng.randrange(16)))
        # With few different hashes, many collisions must be noticed.
        assert audit_outline(outline) == audit_outline(outline, modulus=5) == cheapest(outline)


def test_a_chat_of_many_rows():
    assert audit_outline("s" + "ua" * 10_000) == (0, "K" * 20_001)


def test_odd_chats(spark):
    rows = [
        (1, 2, "assistant", "Fine. "), (1, 1, "user", "How are you?"), (1, 5, "user", "And"), (1, 5, "user", "And"),
        (2, None, "tool", "Hello."), (2, 0, None, None), (None, 0, "user", "Hi!"), (3, 7, "user", ""),
    ]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as audit")
    audits = audit_conversations(chats)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audits.collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 8, "KKDD"),
        2: (0, 1, 0, 0, 1, 8, "DD"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    repaired = [tuple(r) for r in apply_audits(chats, audits).orderBy("conv_id", "place").collect()]
    assert repaired == [
        (None, 0, 0, "user", "Hi!", "K"), (None, 1, None, "assistant", "", "I"),
        (1, 0, 1, "user", "How are you?", "K"), (1, 1, 2, "assistant", "Fine. ", "K"),
    ]
    assert audit_conversations(chats.limit(0)).collect() == apply_audits(chats.limit(0), audits.limit(0)).collect() == []
