"""Repairs the turns of conversations at the least cost, so that user and assistant alternate after an optional system turn.

Every conversation is a lattice: one stage before each row and one at the end,
with four nodes a stage for the roles taken so far. Edits are arcs with integer
costs. Node prices that an auction settles give the cost to the end from every
node, and the arcs they leave tight are the cheapest edits.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: Nodes of a stage: nothing taken yet, system, user, assistant. After each, the roles that may follow.
_FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The turn that a changed or inserted row becomes after each node.
_TURNS = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
#: A conversation may end after nothing or an assistant; elsewhere the missing turns are inserted.
_ENDS, _TRAILING = (0, 2 * INSERT_COST, INSERT_COST, 0), (0, 2, 1, 0)

_COLUMNS = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"]
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _arcs(role: str, fault: str | None, node: int) -> Iterator[tuple[str, int, bool, int]]:
    """Edits at ``node`` in alphabetical order: letter, cost, whether it takes the row, and the node reached."""
    extra = TRUNCATED_COST if fault == "truncated" else 0
    bound = fault in ("blank", "duplicate")
    yield DELETE, DELETE_COST, True, node
    yield INSERT, INSERT_COST, False, _TURNS[node][1]
    if not bound and role in _FOLLOWS[node]:
        yield KEEP, extra, True, _FOLLOWS[node][role]
    if not bound:
        yield REROLE, REROLE_COST + extra, True, _TURNS[node][1]


@functools.lru_cache(maxsize=4096)
def _stage(role: str, fault: str | None, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Prices of the four nodes before a row, given those after it, and each node's cheapest edits with the node they reach.

    From each node a path grows along its cheapest arc. Where a node's price is
    below what its arcs ask, the price rises and the path draws back one node; it
    ends at a node whose price has settled, which settles every node on it.
    """
    arcs = [list(_arcs(role, fault, node)) for node in range(4)]
    prices, settled = [min(ahead)] * 4, set()

    def asked(arc: tuple[str, int, bool, int]) -> int:
        return arc[1] + (ahead if arc[2] else prices)[arc[3]]

    for origin in range(4):
        path = [origin]
        while path[-1] not in settled:
            node = path[-1]
            best = min(arcs[node], key=asked)
            if prices[node] < asked(best):
                prices[node] = asked(best)
                if len(path) > 1:
                    path.pop()
            elif best[2]:
                break
            else:
                path.append(best[3])
        settled.update(path)

    edits = []
    for node in range(4):
        letters, crossed = "", False
        while not crossed:
            letter, _, crossed, after = next(arc for arc in arcs[node] if asked(arc) == prices[node])
            letters, node = letters + letter, after
        edits.append((letters, node))
    return tuple(prices), tuple(edits)


def _priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows from the last to the first of each conversation: their place from the end, and the edits for each node before them."""
    now, place, prices = object(), 0, _ENDS
    for batch in batches:
        places, plans = [], []
        for conv, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if conv != now:
                now, place, prices = conv, 0, _ENDS
            prices, edits = _stage(role[:1], fault, prices)
            # Only differences between prices decide, so small ones serve as well and repeat more often.
            least = min(prices)
            prices = tuple(p - least for p in prices)
            place += 1
            places.append(place)
            plans.append(" ".join(f"{letters}{node}" for letters, node in edits))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64()), pa.array(plans, pa.string())], [*batch.schema.names, "place", "plan"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows from the first on, each with the edit on the path taken, among them the turns that are inserted."""
    now, node = object(), 0
    for batch in batches:
        source, edits, roles = [], [], []

        def insert(row: int, node: int) -> int:
            role, after = _TURNS[node]
            source.append(row), edits.append(INSERT), roles.append(role)
            return after

        for row, (conv, role, place, plan) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "place", "plan")))):
            if conv != now:
                now, node = conv, 0
            *inserts, letter, after = plan.split(" ")[node]
            for _ in inserts:
                node = insert(row, node)
            source.append(row), edits.append(letter), roles.append({KEEP: role, REROLE: _TURNS[node][0]}.get(letter))
            node = int(after)
            for _ in range(_TRAILING[node] if place == 1 else 0):
                node = insert(row, node)
        own = pa.array([None if letter == INSERT else row for row, letter in zip(source, edits)], pa.int64())
        columns = [batch.column("conv_id").take(pa.array(source, pa.int64())), *(batch.column(c).take(own) for c in ("turn", "role", "text", "fault"))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(edits, pa.string()), pa.array(roles, pa.string())], _COLUMNS)


def repaired(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` and every turn to insert, with its fault and the ``edit`` that the cheapest repair makes.

    Within a conv_id, rows count in the order of turn (nulls first), then role and text;
    a null role or text counts as one space, and rows with a null conv_id as one conversation.
    fault is the first that applies: blank (no visible character), duplicate (role and
    text came earlier) or truncated (the text does not end in one of ``.!?``).
    edit is K (keep), R (change the role to user or assistant, cost 1), D (delete, 2; the
    only choice for blank and duplicate rows) or I (insert an empty turn, 5); keeping a
    truncated row costs 5 more. Of equally cheap repairs the alphabetically first is taken.
    new_role is the role after the repair, null for deleted rows, and text is null in inserted ones.

    Partitions hold whole conversations in order. Rows pass through as a stream, so a
    long conversation needs no more memory than a short one.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role"), space).alias("role"), F.coalesce(F.col("text"), space).alias("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(end == "", "blank").when(F.row_number().over(earlier) > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("fault", fault)
    backwards = [F.col("conv_id"), *(F.desc_nulls_last(c) for c in ("turn", "role", "text", "fault"))]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    priced = rows.repartition("conv_id").sortWithinPartitions(*backwards).mapInArrow(_priced, f"{schema}, place long, plan string")
    return priced.sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(_edited, f"{schema}, edit string, new_role string")


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, found = None, None
    for batch in batches:
        done = []
        for conv, turn, role, text, fault, edit, new_role in zip(*(batch.column(c).to_pylist() for c in _COLUMNS)):
            if found is None or conv != now:
                done += [found] if found else []
                now, found = conv, dict.fromkeys(_COUNTS, 0) | {"conv_id": conv, "audit": [], "hash": hashlib.sha256(), "turns": (None, None, 0), "role": None, "lines": 0}
            if edit != INSERT:
                first, last, several = found["turns"]
                if turn is not None and turn != last:
                    found["turns"] = turn if first is None else first, turn, several + 1
                if fault:
                    found[fault] += 1
                found["illegal"] += found["role"] is not None and found["role"] + role[:1] not in ("su", "ua", "au")
                found["role"] = role[:1]
            found["cost"] += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
            found["cost"] += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
            found["audit"].append(edit)
            if edit != DELETE:
                found["hash"].update(f"{chr(10) if found['lines'] else ''}{new_role}:{text or ''}".encode())
                found["lines"] += 1
        yield _reports(done, batch.schema.field("conv_id").type)
    if found:
        yield _reports([found], batch.schema.field("conv_id").type)


def _reports(found: list[dict], key: pa.DataType) -> pa.RecordBatch:
    for x in found:
        first, last, several = x["turns"]
        x["gaps"] = last - first + 1 - several if several else 0
    columns = [pa.array([x["conv_id"] for x in found], key), *(pa.array([x[c] for x in found], pa.int64()) for c in _COUNTS)]
    columns += [pa.array(["".join(x["audit"]) for x in found], pa.string()), pa.array([x["hash"].hexdigest() for x in found], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", *_COUNTS, "audit", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turns, faults by kind, illegal role changes, and the repair.

    cost is what the repair costs, audit its edits in order, and repaired_sha256 the
    digest of the repaired ``role:text`` lines.
    """
    rows = repaired(turns)
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return rows.mapInArrow(_reported, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {counts}, audit string, repaired_sha256 string")
