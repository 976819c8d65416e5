"""Overlap groups, infilling and conversation repair against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import collections
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridline.llm import conversations, infill, overlaps

SCHEMA = "doc_id long, text string, key long, size string, row int"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = np.random.default_rng(5)
    say = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 5000, n))
    base = say(400).split()
    changed = lambda *at: " ".join("new" if k in at else w for k, w in enumerate(base))
    rows = [say(int(n)) for n in rng.integers(1, 80, 30)] + [" ".join(base)] * 3
    rows += [changed(k, k + 40) for k in range(0, 300, 15)] + [None, "", " \t\n", "One", "one", "one two", "long " * 3000, "kept <S> as it is"]
    # A chain: the second text, without a number, links the first with the third.
    chain = [changed(*range(0, 12)), changed(*range(0, 30)), changed(*range(0, 46))]
    return [*enumerate(rows, 10), (500, chain[0]), (None, chain[1]), (501, chain[2]), (10, rows[0]), (11, "a second text under a known number")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, k, "x", k) for k, (i, t) in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_overlap_groups_lose_no_link(docs, texts, words, percent):
    def runs(text):
        found = (text or "").lower().split()
        return {tuple(found[k : k + words]) for k in range(max(len(found) - words + 1, 1))} if found else set()

    sets = [runs(t) for _, t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[b] if g == group[a] else g for g in group]
    least = lambda g: min((i for (i, _), other in zip(texts, group) if other == g and i is not None), default=None)
    want = collections.Counter((i, len(s), least(g)) for (i, _), s, g in zip(texts, sets, group))
    assert collections.Counter(tuple(r) for r in overlaps.overlap_groups(docs, words, percent).collect()) == want


def test_long_texts_that_share_half_are_ruled_out_early():
    rng = np.random.default_rng(1)
    new = lambda n: rng.integers(0, 2**64, n, np.uint64)
    base = new(4000)
    sets = [np.unique(x) for x in (base, np.append(base[:3900], new(250)), np.append(base[:2000], new(2000)), new(60_000), new(61_000))]
    data = pa.RecordBatch.from_arrays([pa.array([b"k"] * 5), pa.array([x.tobytes() for x in sets])], ["key", "data"])
    odd = next(overlaps._heads(np.zeros(1 << 20, np.int32), 90)(iter([data]))).column("odd")
    pairs = list(itertools.combinations(range(5), 2))
    a, b = (pa.array(x) for x in zip(*pairs))
    assert all(n <= len(np.setxor1d(sets[i], sets[j])) for n, (i, j) in zip(overlaps._apart(odd.take(a), odd.take(b)), pairs))
    sizes = pa.array([len(sets[i]) + len(sets[j]) for i, j in pairs])
    batch = pa.RecordBatch.from_arrays([a, b, sizes, odd.take(a), odd.take(b)], ["a", "b", "sizes", "a_odd", "b_odd"])
    kept = next(overlaps._near(90)(iter([batch]))).to_pydict()
    assert (0, 1) in zip(kept["a"], kept["b"]) and not {(0, 2), (1, 2), (3, 4)} & {*zip(kept["a"], kept["b"])}


def test_infilling_moves_the_middle_and_gives_texts_back(docs, texts):
    rows = infill.with_infill(docs, percent=100, suffix_first=50).select("text", "infill.*", infill.restored(F.col("infill.output"), F.col("infill.form")).alias("back")).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r.text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        assert (r.back, r.n) == (text, len(units))
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None
            continue
        prefix, middle, suffix = text[: r.prefix_chars], text[r.prefix_chars :][: r.middle_chars], text[r.prefix_chars + r.middle_chars :]
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if r.form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert len(prefix) in [0, *itertools.accumulate(map(len, units))]


def test_empty_tables(docs, spark):
    none = docs.where("false")
    assert overlaps.overlap_groups(none).count() == infill.with_infill(none).count() == 0
    assert conversations.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def _cheapest(rows):
    """(cost, edits) of the best repair, by trying every edit of every row up to a cost."""
    best = {"": (0, "")}

    def inserted(found):
        for _ in range(2):
            for roles, (cost, edits) in list(found.items()):
                for role in "ua":
                    keep(found, roles[-1:] + role if roles else role, (cost + 5, edits + "I"), roles)
        return found

    def keep(found, state, value, before):
        if re.fullmatch("s|u|su|au|ua|aua", state) and not (state == "u" and before not in ("", "s")):
            found[state[-1]] = min(found.get(state[-1], (999, "")), value)

    for role, fault in rows:
        after = {}
        for before, (cost, edits) in inserted(best).items():
            after[before] = min(after.get(before, (999, "")), (cost + 2, edits + "D"))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                for new, price, letter in ((role[:1], 0, "K"), ("u", 1, "R"), ("a", 1, "R")):
                    if (before, new) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                        after[new] = min(after.get(new, (999, "")), (cost + price + more, edits + letter))
        best = after
    found = inserted(best)
    return min(v for k, v in found.items() if k in ("", "a"))


def test_repairs_are_the_cheapest(spark):
    rng = np.random.default_rng(8)
    # Made-up chats with missing, repeated, cut and misattributed turns.
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "cut off", " \n", None, "Why? ", "Fine."]
    rows = [(c if c else None, int(t) if t else None, roles[rng.choice(5, p=[0.4, 0.35, 0.1, 0.1, 0.05])], str(rng.integers(4)) + texts[k] if k < 3 else texts[k])
            for c in range(150) for t in range(rng.integers(1, 9)) for k in [rng.integers(7)]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.repair_report(table).collect()}
    chats = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        chats[conv].append((-1 if turn is None else turn, " " if role is None else role, " " if text is None else text))
    assert got.keys() == chats.keys()
    for conv, turns in chats.items():
        seen, faults = set(), []
        for _, role, text in sorted(turns):
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None if text.strip()[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faults.append((role, fault))
        assert (got[conv].cost, got[conv].audit) == _cheapest(faults), faults


def test_repaired_rows_alternate(spark):
    # Made up: the assistant's answer is missing, and the last one is repeated.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "user", "Still there?"), (1, 4, "assistant", "Yes."), (1, 5, "assistant", "Yes.")]
    table = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string")
    kept = [(r.edit, r.new_role, r.text) for r in conversations.repaired(table).collect()]
    assert "".join(e for e, _, _ in kept) == conversations.repair_report(table).first().audit == "KDKKD"
    assert [r for e, r, _ in kept if e != "D"] == ["system", "user", "assistant"]
