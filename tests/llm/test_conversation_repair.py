"""Conversation repair against a search over all edits. All chat turns and their faults are made up."""

import hashlib
import heapq
import random
import re

from storeledger.llm import conversation_repair
from storeledger.llm.role_grammar import Repair

LEGAL = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, place string"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("" if text.rstrip(" \t\n\r\x0b\f")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Search all edits by cost and audit, with no grammar but the pattern itself."""
    found, heap, done = faults(rows), [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if at == len(rows) and LEGAL.fullmatch(roles):
            return cost, audit, "\n".join(out)
        # What may follow depends only on the start of the roles and on their last pair.
        state = (at, roles[:1] == "s", roles[-1:], len(roles) > 1, bool(LEGAL.fullmatch(roles)))
        if state in done or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        done.add(state)
        for r in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + r[0], (*out, f"{r}:")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, out))
            if found[at] not in ("blank", "duplicate"):
                extra = found[at] == "truncated"
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + (role[:1] or " "), (*out, f"{role}:{text}")))
                for r in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 2, audit + "R", at + 1, roles + r[0], (*out, f"{r}:{text}")))


def expected(turns):
    rows = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    numbers = {t[0] for t in rows if t[0] is not None}
    rows = [(role or "", text or "") for _, role, text in rows]
    kinds = faults(rows)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, text = cheapest(rows)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()), text


def made_conversations():
    rng = random.Random(11)
    texts = ["Hello.", "Yes!", "no", "", " \n", "Really? ", "É.", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    out = {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.random()}.") for _ in range(rng.randint(1, 9))]
           for c in range(150)}
    out[500] = [(i, "user" if i % 2 else "assistant", f"{i}{rng.choice(['.', ''])}") for i in range(700)]
    return out


def test_report_matches_search(spark):
    made = made_conversations()
    turns = spark.createDataFrame([(c, *t, "clash") for c, rows in made.items() for t in rows], TURNS).repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*made, 900]], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in conversation_repair.repair_report(turns, ids).collect()}
    assert found.pop(900) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    wanted = {c: expected(rows) for c, rows in made.items()}
    assert found == {c: w[0] for c, w in wanted.items()}
    lines = {}
    for r in sorted(conversation_repair.repaired_turns(turns).collect(), key=lambda r: (r["conv_id"], r["place"])):
        assert r["place"] == len(lines.setdefault(r["conv_id"], []))
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert {c: "\n".join(x) for c, x in lines.items()} == {c: w[1] for c, w in wanted.items() if w[1]}


def test_very_long_conversation_holds_few_turns():
    settled = []
    repair = Repair(lambda *one: settled.append(one))
    for i in range(50_000):
        repair.add("assistant" if i % 2 else "user", "ok.", i % 97 == 5, False)
        assert len(repair.turns) < 1000
    cost, audit = repair.close()
    assert cost > 0 and len(audit) >= 50_000 and len(settled) == sum(e != "D" for e in audit)


def test_empty_table(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_repair.repair_report(none).collect() == [] == conversation_repair.repaired_turns(none).collect()
