"""Repair of conversations, against all possible edits of short ones.  All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

from martflow.llm.conversations import apply_repairs, cheapest_edits, conversation_digests, plan_repairs
from martflow.llm import conversations

SHAPE = re.compile("(s?(ua)+)?")
FAULTS = ("blank", "duplicate", "truncated")


def faults_of(rows):
    """The fault of each (turn, role, text)."""
    found, seen = [], set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        found.append("blank" if not stripped else "duplicate" if (role, text) in seen else
                     "truncated" if stripped[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def every_repair(rows):
    """(cost, audit, repaired turns) of the best of all edits, found by trying them."""
    choices = []
    for (_, role, text), fault in zip(rows, faults_of(rows)):
        own = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            own += [(extra, "K", [(role, text)]), (3 + extra, "R", [("user", text)]), (3 + extra, "R", [("assistant", text)])]
        choices.append(own)
    inserts = [[(0, "", [])], [(3, "I", [(role, "")]) for role in ("user", "assistant")],
               [(6, "II", [("user", ""), ("assistant", "")]), (6, "II", [("assistant", ""), ("user", "")])]]
    inserts = [way for ways in inserts for way in ways]
    steps = [inserts, *itertools.chain.from_iterable((own, inserts) for own in choices)]
    best = None
    for ways in itertools.product(*steps):
        cost = sum(way[0] for way in ways)
        if best and cost > best[0]:
            continue
        turns = [turn for way in ways for turn in way[2]]
        if SHAPE.fullmatch("".join(role[:1] or "-" for role, _ in turns)):
            found = cost, "".join(way[1] for way in ways), turns
            best = min(best, found) if best else found
    return best


def checked(spark, talks):
    """Compare the reports, repaired turns and digests of ``{conv_id: [(turn, role, text)]}`` with the plain versions."""
    rows = [(conv_id, *row) for conv_id, talk in talks.items() for row in talk]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, cost int")
    plans = plan_repairs(frame)
    reports = {row.conv_id: row for row in plans.collect()}
    assert len(reports) == len(talks) == plans.count()
    repaired = apply_repairs(frame, plans)
    turns = {}
    for row in sorted(repaired.collect(), key=lambda row: row.place):
        turns.setdefault(row.conv_id, []).append((row.role, row.text))
    digests = {row.conv_id: row.sha256 for row in conversation_digests(repaired).collect()}
    assert digests == {conv_id: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in talk).encode()).hexdigest()
                       for conv_id, talk in turns.items()}
    return reports, turns


def made_up_talk(rng, length):
    texts = ["Yes.", "No!", "Well", " ", "Why?", "It is so. "]
    roles = ["user", "assistant", "system", "tool", ""]
    talk = [(rng.choice([None, 1, 2, 3, 7]), rng.choices(roles, [6, 6, 2, 1, 1])[0], rng.choice(texts)) for _ in range(length)]
    return sorted(talk, key=lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.md5(
        f"{len(row[1])}:{row[1]}:{row[2]}".encode()).hexdigest()))


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = random.Random(5)
    talks = {i: made_up_talk(rng, i % 3 + 1) for i in range(90)}
    talks |= {i: made_up_talk(rng, 4) for i in range(90, 96)}
    reports, turns = checked(spark, talks)
    for conv_id, talk in talks.items():
        report, faults = reports[conv_id], faults_of(talk)
        assert (report.cost, report.audit, turns.get(conv_id, [])) == every_repair(talk), talk
        assert tuple(getattr(report, fault) for fault in FAULTS) == tuple(map(faults.count, FAULTS))
        numbers = {turn for turn, _, _ in talk} - {None}
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[:1] or "-" for _, role, _ in talk]
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def plain_repair(codes):
    """Cost and audit by going through the turns one by one, with an edit after the other."""
    best = {0: (0, "")}

    def reach(ways, state, cost, audit):
        ways[state] = min(ways.get(state, (cost, audit)), (cost, audit))

    def with_inserts(ways):
        for _ in range(3):
            for state, (cost, audit) in list(ways.items()):
                reach(ways, 3 if state == 2 else 2, cost + 3, audit + "I")
        return ways

    for role, fault in codes:
        after = {}
        for state, (cost, audit) in with_inserts(best).items():
            reach(after, state, cost + 4, audit + "D")
            if fault not in "bd":
                extra, wanted = 3 * (fault == "t"), 3 if state == 2 else 2
                reach(after, wanted, cost + 3 + extra, audit + "R")
                if role == ("a" if state == 2 else "u"):
                    reach(after, wanted, cost + extra, audit + "K")
                if role == "s" and state == 0:
                    reach(after, 1, cost + extra, audit + "K")
        best = after
    return min(way for state, way in with_inserts(best).items() if state in (0, 3))


def test_segments_join_to_the_same_repair(spark, monkeypatch):
    """A long conversation lies in many segments, and equal numbers and turns cross their bounds."""
    rng = random.Random(7)
    talk = [(turn // 3 * 2, rng.choices(["user", "assistant", "system"], [5, 5, 1])[0],
             rng.choice([f"Text {turn}.", f"Text {turn}", "Yes.", ""])) for turn in range(3000)]
    talk.sort(key=lambda row: (row[0], row[1], hashlib.md5(f"{len(row[1])}:{row[1]}:{row[2]}".encode()).hexdigest()))
    reports, turns = checked(spark, {5: talk, 6: talk[:700], 7: [(0, "user", "Hm?")]})
    for conv_id, part in ((5, talk), (6, talk[:700])):
        faults = faults_of(part)
        codes = [role[0] + (fault[:1] or "k") for (_, role, _), fault in zip(part, faults)]
        assert (reports[conv_id].cost, reports[conv_id].audit) == plain_repair(codes)
        assert reports[conv_id].duplicate == faults.count("duplicate")
        numbers = {turn for turn, _, _ in part}
        assert reports[conv_id].gaps == max(numbers) + 1 - len(numbers)
        assert SHAPE.fullmatch("".join(role[0] for role, _ in turns[conv_id]))


def test_searches_meet_at_the_least_audit():
    assert cheapest_edits(("uk", "ak"), 0, 3) == (0, "KK")
    assert cheapest_edits(("ab",), 2, 0) is None
    assert conversations._table("ubak")


def test_odd_turns(spark):
    schema = "conv_id string, turn long, role string, text string"
    frame = spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Hello."), ("b", None, None, "Hm.")], schema)
    plans = plan_repairs(frame)
    found = {row.conv_id: (row.gaps, row.blank, row.cost, row.audit) for row in plans.collect()}
    assert found == {None: (0, 1, 7, "DKI"), "b": (0, 0, 4, "D")}
    assert [tuple(row) for row in apply_repairs(frame, plans).orderBy("place").collect()] == [
        (None, 0, "user", "Hello.", "K"), (None, 1, "assistant", "", "I")]
    empty = frame.limit(0)
    assert plan_repairs(empty).count() == apply_repairs(empty, plan_repairs(empty)).count() == 0
    assert conversation_digests(apply_repairs(empty, plan_repairs(empty))).count() == 0
