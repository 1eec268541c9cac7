"""Repair of conversations whose turns are missing, repeated, blank, cut off or under the wrong role.

A repaired conversation has an optional system turn and then pairs of a user's
and an assistant's turn.  Turns can be kept, put under another role, deleted and
inserted; a bidirectional Dijkstra search over the lattice of turns and roles
finds the cheapest edits.  Long conversations are cut into segments that are
searched in parallel, from and to every role, and then joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import prepare, stored

SEGMENT = 9  # segments have 2^9 turns at most
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs of edits, and of a truncated turn that stays
SPACE = r"[\x20\x09-\x0D]"

# Which role the next turn takes after nothing, the system's, the user's and the assistant's turn, and where it leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ENDS = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}  # what completes it


@lru_cache
def _moves(turn: str) -> list[tuple[int, int, str, int]]:
    """Edits of a turn as (state before, state after, edit, cost); ``turn`` is its role's initial and its fault."""
    role, fault = turn
    moves = [(state, state, "D", DELETE) for state in NEXT]
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        moves += [(state, after, "R", REROLE + extra) for state, (_, after) in NEXT.items()]
        moves += [(state, after, "K", extra) for state, (wanted, after) in NEXT.items() if wanted == role]
        if role == "s":
            moves.append((START, SYSTEM, "K", extra))
    return moves


def cheapest_edits(turns: tuple[str, ...], start: int, end: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits that lead from one state to another; of equal costs the least audit.

    Inserted turns stand before one of ``turns``, never after the last, so that
    no audit to a state is the beginning of another of equal cost.
    """
    last = len(turns)

    def edges(place: int, state: int, back: bool) -> Iterator[tuple[int, int, str, int]]:
        if place < last:
            for before, (_, after) in NEXT.items():
                if (after if back else before) == state:
                    yield place, before if back else after, "I", INSERT
        if place > 0 if back else place < last:
            for before, after, edit, cost in _moves(turns[place - 1 if back else place]):
                if (after if back else before) == state:
                    yield place + (-1 if back else 1), before if back else after, edit, cost

    # Labels of the forward and the reverse search: cost and audit of each node.  Edits that cost nothing go on by a
    # turn, so among equal costs the nodes nearer to the search's origin come first, and their audits are final.
    labels = {(0, start): (0, "")}, {(last, end): (0, "")}
    heaps = [(0, 0, "", start)], [(0, 0, "", end)]
    done: tuple[set, set] = set(), set()
    best = 0 if last == 0 and start == end else None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, steps, audit, state = heappop(heaps[back])
        node = (last - steps if back else steps), state
        if node in done[back]:
            continue
        done[back].add(node)
        for place, other, edit, price in edges(*node, back):
            label = cost + price, edit + audit if back else audit + edit
            if (place, other) not in labels[back] or label < labels[back][place, other]:
                labels[back][place, other] = label
                heappush(heaps[back], (label[0], last - place if back else place, label[1], other))
                if (place, other) in labels[not back]:
                    total = label[0] + labels[not back][place, other][0]
                    best = total if best is None else min(best, total)
    if best is None:
        return None
    return best, min(audit + labels[1][node][1] for node, (cost, audit) in labels[0].items()
                     if node in labels[1] and cost + labels[1][node][0] == best)


@lru_cache(4096)
def _table(turns: str) -> list[tuple[int, int, int, str]]:
    """(start, end, cost, audit) for all states that a segment can lead from and to."""
    split = tuple(turns[i:i + 2] for i in range(0, len(turns), 2))
    found = ((start, end, cheapest_edits(split, start, end)) for start in NEXT for end in NEXT)
    return [(start, end, *edits) for start, end, edits in found if edits]


def _ordered_turns(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``digest``, whose order breaks ties."""
    role, text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    return turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"))


def _fault(text: Column) -> Column:
    end = F.regexp_extract(text, rf"(?s)([^\x20\x09-\x0D]){SPACE}*\z", 1)
    return F.when(end == "", "b").when(end.isin(".", "!", "?"), "k").otherwise("t")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What :func:`plan_repairs` has to know of each segment."""
    for batch in batches:
        out = []
        for turns, firsts in zip(batch.column("turns").to_pylist(), batch.column("firsts").to_pylist()):
            turns.sort(key=lambda row: row["place"])
            firsts = set(firsts)
            codes = [row["code"] if row["place"] in firsts or row["code"][1] == "b" else row["code"][0] + "d" for row in turns]
            faults, known = [code[1] for code in codes], sorted({row["turn"] for row in turns} - {None})
            out.append(("".join(codes), faults.count("b"), faults.count("d"), faults.count("t"), len(known),
                        known[0] if known else None, known[-1] if known else None,
                        [dict(zip(("start", "end", "cost", "audit"), way)) for way in _table("".join(codes))]))
        ways = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]))
        kinds = [pa.string(), *[pa.int64()] * 6, ways]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("segment"),
                                          *(pa.array(column, kind) for column, kind in zip(zip(*out), kinds))],
                                         ["conv_id", "segment", "codes", "blank", "duplicate", "truncated", "turns", "low",
                                          "high", "ways"])


def _joined(segments: Iterator[dict]) -> tuple:
    """The report of a conversation from its segments in order."""
    counts, illegal, role = [0, 0, 0], 0, ""
    turns, low, high = 0, None, None
    # Cost and rank of the cheapest way to each state; ranks follow the order of the audits.
    reached, steps = {START: (0, 0)}, []
    for row in segments:
        counts = [total + row[name] for total, name in zip(counts, ("blank", "duplicate", "truncated"))]
        roles = role + row["codes"][::2]
        illegal += sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        role = roles[-1]
        if row["turns"]:
            turns += row["turns"] - (row["low"] == high)
            low, high = row["low"] if low is None else low, row["high"]
        ways: dict[int, tuple] = {}
        for way in row["ways"]:
            if way["start"] in reached:
                cost, rank = reached[way["start"]]
                ways[way["end"]] = min(ways.get(way["end"], (float("inf"),)),
                                       (cost + way["cost"], rank, way["audit"], way["start"]))
        order = sorted(ways, key=lambda end: ways[end][1:3])
        reached = {end: (ways[end][0], rank) for rank, end in enumerate(order)}
        steps.append({end: (way[3], way[2]) for end, way in ways.items()})
    (cost, _), state = min(((cost + ENDS[state][0], rank), state) for state, (cost, rank) in reached.items())
    pieces = [ENDS[state][1]]
    for step in reversed(steps):
        state, audit = step[state]
        pieces.append(audit)
    gaps = high - low + 1 - turns if turns else 0
    return gaps, *counts, illegal, cost, "".join(reversed(pieces))


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each conversation's segments, which arrive one after the other."""
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind, held = None, []

    def rows() -> Iterator[dict]:
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for start in range(0, batch.num_rows, 256):
                yield from batch.slice(start, 256).to_pylist()

    def packed() -> pa.RecordBatch:
        columns = zip(zip(*held), [kind, *[pa.int64()] * 6, pa.string()])
        return pa.RecordBatch.from_arrays([pa.array(*column) for column in columns], ["conv_id", *names])

    for conv_id, segments in groupby(rows(), lambda row: row["conv_id"]):
        held.append((conv_id, *_joined(segments)))
        if len(held) == 1024:
            yield packed()
            held.clear()
    if held:
        yield packed()


def plan_repairs(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The faults of each conversation and the cheapest edits that give it the right structure.

    Turns are taken by their number, null first; equal numbers by role and
    then in a fixed order.  Each turn's first fault counts: ``blank``,
    ``duplicate`` (role and text occur earlier) or ``truncated`` (it does not end
    in a full stop, exclamation or question mark).  Blank and duplicate turns have to go; keeping a truncated one costs
    extra.  ``gaps`` is the number of missing turn numbers, ``illegal`` that of
    neighbouring turns whose roles can't follow each other, ``cost`` the price of
    the edits, and ``audit`` has an initial for each: keep, rerole, delete, insert.
    Among equally cheap edits the least audit is taken.

    Null roles and texts are empty; a null ``conv_id`` is a conversation of its
    own.  An empty table gives an empty report.
    """
    spark = turns.sparkSession
    prepare(spark)
    rows = _ordered_turns(turns, conv_id, turn, role, text)
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    # Sorting deals even a single long conversation out to many tasks; the place is a turn's number in this order.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest"]
    light = (rows.select("conv_id", "turn", "role", "digest", F.concat(initial, _fault(F.col("text"))).alias("code"))
             .withColumn("row", F.monotonically_increasing_id()))
    places = stored(light.repartitionByRange(*order, "row").sortWithinPartitions(*order, "row")
                    .select("conv_id", "turn", "digest", "code", F.monotonically_increasing_id().alias("place")), "turns")
    firsts = places.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select(
        "conv_id", "place", F.lit(None).cast("struct<place: long, turn: long, code: string>").alias("turn"),
        F.col("place").alias("first"))
    both = places.select("conv_id", "place", F.struct("place", "turn", "code").alias("turn"),
                         F.lit(None).cast("long").alias("first")).union(firsts)
    segments = both.groupBy("conv_id", F.shiftright("place", SEGMENT).alias("segment")).agg(
        F.collect_list("turn").alias("turns"), F.collect_list("first").alias("firsts"))
    kind = turns.schema[conv_id].dataType.simpleString()
    solved = segments.mapInArrow(_solve, f"conv_id {kind}, segment long, codes string, blank long, duplicate long, "
                                         "truncated long, turns long, low long, high long, "
                                         "ways array<struct<start: long, end: long, cost: long, audit: string>>")
    return solved.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(
        _reports, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's audit, which arrives before its turns."""
    audit, at, state, place = "", 0, START, 0
    names = {"u": "user", "a": "assistant"}
    for batch in batches:
        out = []

        def add(conv_id: object, role: str, text: str, edit: str) -> None:
            nonlocal place
            out.append((conv_id, place, role, text, edit))
            place += 1

        def inserted(conv_id: object) -> None:
            nonlocal at, state
            while audit[at:at + 1] == "I":
                role, state = NEXT[state]
                add(conv_id, names[role], "", "I")
                at += 1

        for conv_id, role, text, given in zip(*(batch.column(name) for name in ("conv_id", "role", "text", "audit"))):
            conv_id = conv_id.as_py()
            if given.is_valid:
                audit, at, state, place = given.as_py(), 0, START, 0
                inserted(conv_id)
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                role = role.as_py()
                if edit == "K" and role[0] == "s":
                    state = SYSTEM
                else:
                    wanted, state = NEXT[state]
                    role = role if edit == "K" else names[wanted]
                add(conv_id, role, text.as_py(), edit)
            inserted(conv_id)
        columns = zip(zip(*out) if out else [()] * 5,
                      [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()])
        yield pa.RecordBatch.from_arrays([pa.array(*column) for column in columns],
                                         ["conv_id", "place", "role", "text", "edit"])


def apply_repairs(turns: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` from 0, ``role``, ``text`` and the ``edit`` that led to each.

    ``plans`` comes from :func:`plan_repairs` for the same turns.  A conversation's turns lie in one partition, in
    order; they stream through its task, however many there are.
    """
    prepare(turns.sparkSession)
    rows = _ordered_turns(turns, conv_id, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    given = plans.select("conv_id", *(F.lit(None).cast(rows.schema[name].dataType).alias(name)
                                      for name in ("turn", "role", "text", "digest")), "audit")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return (rows.union(given).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "digest")
            .select("conv_id", "role", "text", "audit")
            .mapInArrow(_apply, f"conv_id {kind}, place long, role string, text string, edit string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``sha256`` of each conversation's lines ``role:text`` as :func:`apply_repairs` returns them, one after the other."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state = [], None
        for batch in batches:
            ids = batch.column("conv_id")
            for i, (place, role, text) in enumerate(zip(*(batch.column(name) for name in ("place", "role", "text")))):
                if place.as_py() == 0:
                    state = hashlib.sha256()
                    held.append([ids[i].as_py(), state])
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            # The last conversation may go on in the next batch.
            done, held = held[:-1], held[-1:]
            yield packed(ids.type, done)
        if held:
            yield packed(ids.type, held)

    def packed(kind: pa.DataType, rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], kind),
                                           pa.array([row[1].hexdigest() for row in rows], pa.string())], ["conv_id", "sha256"])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, f"conv_id {kind}, sha256 string")
