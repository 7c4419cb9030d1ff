"""Repaired conversations against a plain search over all edits; the turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from foldwise.llm import conversations
from foldwise.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\v\f\r"


def _expected(rows):
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.rstrip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(i, state, inserted=0):
        """(cost, edits) of the cheapest way on from turn i; at most three turns are inserted at one place."""
        ways = [(0, "")] if i == len(rows) and state in ("", "a") else []
        if inserted < 3:
            cost, edits = best(i, NEXT[state], inserted + 1)
            ways.append((cost + 2, "I" + edits))
        if i < len(rows):
            cost, edits = best(i + 1, state)
            ways.append((cost + 3, "D" + edits))
            if faults[i] not in ("blank", "duplicate"):
                extra, initial = faults[i] == "truncated", rows[i][1][:1]
                if initial == NEXT[state] or (initial == "s" and state == ""):
                    cost, edits = best(i + 1, initial)
                    ways.append((cost + extra, "K" + edits))
                cost, edits = best(i + 1, NEXT[state])
                ways.append((cost + 2 + extra, "R" + edits))
        return min(ways) if ways else (10**9, "")

    cost, audit = best(0, "")
    state, lines, left = "", [], iter(rows)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit != "D":
            state = role[0] if edit == "K" else NEXT[state]
            lines.append(f"{role if edit == 'K' else NAMES[state]}:{text}")
    turns = {r[0] for r in rows} - {None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def _made_up_conversations(seed=5):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "And then", "", " \t\n", None, "Why? ", "é 🎉", "x.\n"]
    found = {}
    for conv in [None, *range(60)]:
        n = rng.choice([1, 2, 5, 9, 30])
        turns = [None if rng.random() < 0.1 else rng.randrange(12) for _ in range(n)]
        found[conv] = [(t, rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""]), rng.choice(texts) if rng.random() < 0.5 else f"Line {rng.random()}.") for t in turns]
    found[1000] = [(t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(200)]
    found[1001] = [(t, "user", "The same again.") for t in range(150)]
    return found


@pytest.mark.parametrize("chunk", [conversations.CHUNK, 7])
def test_repairs_equal_a_plain_search(spark, monkeypatch, chunk):
    source = conversations._chunks

    def in_small_chunks(batches):
        conversations.CHUNK = chunk  # set where the task runs
        return source(batches)

    monkeypatch.setattr(conversations, "_chunks", in_small_chunks)
    made_up = _made_up_conversations()
    rows = [(conv, *turn, "x") for conv, turns in made_up.items() for turn in turns]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {conv: _expected(turns) for conv, turns in made_up.items()}
    assert len(found) == len(made_up)


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
