"""Repair of damaged conversations. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from mealgrid.llm import conversations as c

FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}


def slow_edits(roles: str, faults: str) -> tuple[str, int]:
    """All edits in all orders, with up to two insertions before a turn."""
    @lru_cache(None)
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        following, options = FOLLOWING[last], []

        def add(letter: str, cost: int, after: tuple[int, str]) -> None:
            options.append((cost + after[0], letter + after[1]))

        if i == len(roles) and last in ("", "a"):
            options.append((0, ""))
        if inserted < 2:
            add("I", 5, rest(i, following, inserted + 1))
        if i < len(roles):
            add("D", 2, rest(i + 1, last, 0))
            if faults[i] not in "bd":
                cost = 5 if faults[i] == "t" else 0
                add("R", cost + 1, rest(i + 1, following, 0))
                if roles[i] == following or (roles[i] == "s" and not last):
                    add("K", cost, rest(i + 1, roles[i], 0))
        return min(options, default=(1 << 40, ""))

    cost, audit = rest(0, "", 0)
    return audit, cost


def test_edits_are_the_cheapest_and_first():
    chance = random.Random(5)
    for _ in range(1500):
        runs = [(chance.choice("suuaax"), chance.choice("----tbd"), chance.choice([1, 1, 2, 5]))
                for _ in range(chance.randrange(8))]
        roles, faults = "".join(r * n for r, _, n in runs), "".join(f * n for _, f, n in runs)
        assert c.cheapest_edits(roles, faults) == slow_edits(roles, faults)


def test_long_runs_need_few_steps():
    audit, cost = c.cheapest_edits("u" * 100_000, "-" * 100_000)
    assert (audit[:4], len(audit), cost) == ("KRKR", 100_000, 50_000)


@pytest.fixture
def turns(spark):
    def make(*rows):
        return spark.createDataFrame([(*r, "other", 1) for r in rows],
                                     "conv_id long, turn long, role string, text string, audit string, place int")
    return make


def repaired(df):
    audits = c.audit_conversations(df)
    rows = c.repair_conversations(df, audits).collect()
    return sorted((r.conv_id or 0, r.place, r.edit, r.role, r.text) for r in rows)


def test_repairs(turns):
    df = turns((1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello."),
               (2, 0, "user", "One?"), (2, 1, "user", "Two?"), (2, 1, "user", "Two?"), (2, 2, "assistant", "Three"),
               (3, None, "user", None), (3, None, None, " \t"), (None, 7, None, "Who?"), (None, 9, "assistant", "Me."))
    found = {r.conv_id: r for r in c.summarise_repairs(df).collect()}
    assert [(r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
            for r in map(found.get, (1, 2, 3, None))] == [
        (1, 0, 0, 0, 0, 0, "KKK"), (0, 0, 1, 1, 2, 5, "KRDD"), (0, 2, 0, 0, 1, 4, "DD"), (1, 0, 0, 0, 1, 1, "RK")]
    assert repaired(df) == [
        (0, 0, "R", "user", "Who?"), (0, 1, "K", "assistant", "Me."),
        (1, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Hi!"), (1, 2, "K", "assistant", "Hello."),
        (2, 0, "K", "user", "One?"), (2, 1, "R", "assistant", "Two?")]
    assert found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[None].repaired_sha256 == hashlib.sha256(b"user:Who?\nassistant:Me.").hexdigest()


def test_a_conversation_of_many_parts_and_a_very_long_text(turns):
    n = 3000
    rows = [(1, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(n)]
    rows[-1] = (1, n - 1, "assistant", "word " * 200_000 + "end.")
    rows.append((1, n, "user", "Turn 0."))  # said before, in another part
    result, = c.summarise_repairs(turns(*rows)).collect()
    assert (result.audit, result.cost, result.duplicate) == ("K" * n + "D", 2, 1)
    text = "\n".join(f"{role}:{text}" for _, _, role, text in rows[:-1])
    assert result.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_missing_turns_are_put_in(turns):
    rows = [(1, 0, "user", "A?"), (1, 1, "assistant", "B.")]
    assert c.cheapest_edits("", "") == ("", 0)
    assert c.summarise_repairs(turns()).count() == 0
    assert len(repaired(turns(*rows))) == 2
    # Nothing but a system turn: dropping it is cheaper than putting in a pair.
    assert c.cheapest_edits("s", "-") == ("D", 2)
    assert c.cheapest_edits("suauauau", "-" * 8)[0].count("I") == 0
