"""Cheapest repairs of made-up conversations, against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from citysift.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn int, role string, text string, cost string"


def search(turns: tuple[tuple[str, int, bool], ...]) -> tuple[int, str]:
    """Least cost and edits by trying every edit of every turn (role initial, truncated, must go)."""

    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def edit(cost: int, name: str, rest: tuple[int, str]) -> None:
            options.append((cost + rest[0], name + rest[1]))

        wanted = "a" if last == "u" else "u"
        if inserted < 3:
            edit(2, "I", best(i, wanted, inserted + 1))
        if i < len(turns):
            role, truncated, gone = turns[i]
            edit(3, "D", best(i + 1, last, 0))
            if not gone:
                edit(truncated + 2 * (role != wanted), "K" if role == wanted else "R", best(i + 1, wanted, 0))
                if role == "s" and not last:
                    edit(truncated, "K", best(i + 1, "s", 0))
        return min(options, default=(1 << 60, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("segment", [1, 2, 3, 48])
def test_repairs_are_the_cheapest(monkeypatch, segment):
    monkeypatch.setattr(repair, "SEGMENT", segment)
    draw = random.Random(segment)
    for _ in range(1500):
        weights = draw.choice([(1, 4, 4, 1), (5, 1, 1, 1), (1, 9, 9, 0), (1, 1, 1, 6)])
        cut, gone = draw.choice((0.1, 0.9)), draw.choice((0, 0.4))
        turns = tuple((draw.choices("sua?", weights)[0], int(draw.random() < cut), draw.random() < gone) for _ in range(draw.randint(0, 9)))
        cost, edits = repair.cheapest_edits([t[:2] for t in turns if not t[2]])
        drop = [t[2] for t in turns]
        assert (cost + 3 * sum(drop), repair.with_deletions(edits, drop)) == search(turns)


def test_long_conversations_take_time_in_proportion():
    cost, edits = repair.cheapest_edits([("ua"[i % 2], 0) for i in range(20_001)])
    assert (cost, edits) == (2, "K" * 20_001 + "I")


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", None), (1, 2, "assistant", "Hi! ", None),
        (2, 0, "user", "One.", None), (2, 3, "user", "Two", None), (2, 4, "assistant", " ", None), (2, 5, "assistant", "Three.", None),
        (3, 1, "assistant", "Only.", None), (3, 1, "assistant", "Only.", None), (4, None, None, None, None), (None, 1, "user", "Lost.", None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plans = repair.repair_plans(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 0, 1, 2, 6, "KDDK"), 3: (0, 0, 1, 0, 1, 5, "IKD"), 4: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    repaired: dict = {}
    for r in sorted(repair.repaired_turns(turns, plans).collect(), key=lambda r: r["position"]):
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert repaired[2] == ["user:One.", "assistant:Three."]
    assert repaired[3] == ["user:", "assistant:Only."] and repaired[None] == ["user:Lost.", "assistant:"]
    digests = dict(repair.repaired_digests(turns, plans).collect())
    assert digests == {c: hashlib.sha256("\n".join(repaired.get(c, [])).encode()).hexdigest() for c in found}
    for lines in repaired.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    assert repair.repair_plans(turns.limit(0)).count() == 0
