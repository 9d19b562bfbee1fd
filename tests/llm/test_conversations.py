import hashlib
import random
from collections import defaultdict

import pytest

from sluice.llm import alignment, prefix_trie, ranking, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, depth int, position string, next int"


def made_up_turns(seed: int, conversations: int, longest: int = 9) -> list[tuple]:
    """Chat turns made up for the tests: repeated starts, nulls, gaps, repeated rows."""
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randint(1, longest)):
            if rng.random() < 0.08:
                continue
            role = rng.choice(["user", "assistant"] * 6 + ["system", None, "tool"]) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            text = rng.choice(["Hi there.", "Hi there.", "and", "Why? ", "", " \n", None, "a b c!"])
            row = (conv * 3, None if rng.random() < 0.03 else turn, role, text, 1, "x", 2)
            rows += [row] * rng.choice([1] * 15 + [2])
    return rows


def in_order(rows):
    convs = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(turns) for conv, turns in convs.items()}


def brute_trie(convs):
    members = defaultdict(list)
    for conv, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def below(prefix):
        own = (len(members[prefix]) - 1) * (len(prefix[-1][1].split()) if prefix else 0)
        parts = [below(child) for child in children[prefix]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    for prefix, convs_here in members.items():
        ends = ",".join(str(c) for c in convs_here if len(convs[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        yield (convs_here[0], len(prefix), parent, len(convs_here), len(children[prefix]), *below(prefix), hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("short_list", [10, 100_000])
def test_trie_equals_brute_force(spark, short_list):
    # Most conversations begin alike; some have no turns at all.
    rows = [(c, t, r, x, *rest) for c, t, r, x, *rest in made_up_turns(3, 60, 5)]
    rows += [(1000 + i, t, "user", f"same {t}", 1, "x", 2) for i in range(30) for t in range(4)]
    rows += [(-5, t, "user", f"long {t}", 1, "x", 2) for t in range(200)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", 1, "x", 2)], SCHEMA)
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(5000,), (5001,), (5001,)], "conv_id long")
    nodes = prefix_trie.prefix_trie(turns, ids, short_list)
    convs = {c: [t[2:] for t in ts] for c, ts in in_order(rows).items()} | {5000: [], 5001: []}
    # Turns with equal numbers may stand in any fixed order: compare where they do not matter.
    tied = {c for c, ts in in_order(rows).items() if len({t[:2] for t in ts}) < len(ts)}
    if tied:
        turns = turns.where(~turns.conv_id.isin(*tied))
        nodes = prefix_trie.prefix_trie(turns, ids.where(~ids.conv_id.isin(*tied)), short_list)
    expected = brute_trie({c: ts for c, ts in convs.items() if c not in tied})
    assert sorted(map(tuple, nodes.collect())) == sorted(expected)


def test_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_list_ranking_in_many_rounds(spark):
    order = list(range(500))
    random.Random(1).shuffle(order)
    rows = [((a,), (b,)) for a, b in zip(order, order[1:])] + [((order[-1],), None)]
    links = spark.createDataFrame(rows, "item struct<n: int>, next struct<n: int>")
    places = {r["item"]["n"]: r["position"] for r in ranking.rank(links, short=20).collect()}
    assert places == {n: i for i, n in enumerate(order)}


def cheapest(roles: str, faults: str) -> tuple[int, str]:
    """Every way to edit the turns, cheapest first and then in ASCII order of the audits."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    ways = {(0, ""): (0, "")}
    for i in range(len(roles) + 1):
        for _ in range(2 * len(roles) + 2):  # insertions before turn i
            for (at, last), (cost, audit) in list(ways.items()):
                for role in "ua":
                    if at == i and (last, role) in follows:
                        key = i, follows[last, role]
                        ways[key] = min(ways.get(key, (1 << 40, "")), (cost + 3, audit + "I"))
        for (at, last), (cost, audit) in list(ways.items()):
            if at == i < len(roles):
                options = [(4, "D", last)]
                if faults[i] not in "bd":
                    extra = 3 * (faults[i] == "t")
                    options += [(extra, "K", follows[last, roles[i]])] if (last, roles[i]) in follows else []
                    options += [(extra + 3, "R", follows[last, r]) for r in "ua" if (last, r) in follows]
                for more, edit, after in options:
                    key = i + 1, after
                    ways[key] = min(ways.get(key, (1 << 40, "")), (cost + more, audit + edit))
    return min(ways[end] for end in ((len(roles), ""), (len(roles), "a")) if end in ways)


def test_alignment_equals_brute_force():
    rng = random.Random(4)
    for _ in range(2_000):
        roles = "".join(rng.choice("suaua?uaua") for _ in range(rng.randint(0, 8)))
        faults = "".join(rng.choice("-----bdtt") for _ in roles)
        assert alignment.align(roles, faults) == cheapest(roles, faults), (roles, faults)


def test_long_alignment_makes_an_alternating_conversation():
    rng = random.Random(6)
    roles = "s" + "".join(r for r in "ua" * 1_500 if rng.random() > 0.05)
    cost, audit = alignment.align(roles, "-" * len(roles))
    assert cost <= alignment.incumbent(roles, "-" * len(roles))
    new = [role or {"u": "user", "a": "assistant", "s": "system"}[roles[turn - 1]] for turn, role in alignment.new_roles(audit)]
    pairs = new[1:] if new[0] == "system" else new
    assert len(pairs) % 2 == 0 and pairs == ["user", "assistant"] * (len(pairs) // 2)


def test_repair_equals_brute_force(spark):
    rows = made_up_turns(8, 80)
    audits, repaired = turn_repair.repair(spark.createDataFrame(rows + [(None, 1, "user", "x", 1, "x", 2)], SCHEMA))
    audits = {r["conv_id"]: r for r in audits.collect()}
    digests = {r["conv_id"]: r["sha256"] for r in turn_repair.digests(repaired).collect()}
    convs = in_order(rows)
    assert audits.keys() == convs.keys()
    for conv, turns in convs.items():
        faults = ""
        for i, (_, _, role, text) in enumerate(turns):
            blank, seen = not text.strip(), any(t[2:] == (role, text) for t in turns[:i])
            faults += "b" if blank else "d" if seen else "-" if text.strip()[-1] in ".!?" else "t"
        roles = "".join(t[2][:1] if t[2][:1] in ("s", "u", "a") else "?" for t in turns)
        cost, audit = cheapest(roles, faults)
        numbers = {t[1] for t in turns if t[0]}
        found = audits[conv]
        assert (found["cost"], found["audit"]) == (cost, audit)
        assert [found["blank"], found["duplicate"], found["truncated"]] == [faults.count(f) for f in "bdt"]
        assert found["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert found["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        lines = []
        for turn, role in alignment.new_roles(audit):
            old = turns[turn - 1] if turn else (0, 0, "", "")
            lines.append(f"{role or old[2]}:{old[3]}")
        assert digests.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repair_of_nothing(spark):
    audits, repaired = turn_repair.repair(spark.createDataFrame([], SCHEMA))
    assert audits.count() == repaired.count() == 0
