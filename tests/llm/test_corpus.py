"""Corpus operators against plain Python on small texts, with null, empty, repeated and clashing rows."""

from __future__ import annotations

import collections
import os
import re
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from gridline.llm import common, credentials, mixing, near_copies, nearest, packing, quality, repeats, toxicity, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, ids string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made up for the test: random words, copies, near-copies, secrets, insults, and odd rows."""
    rng = np.random.default_rng(3)
    vocabulary = ["".join(rng.choice(list("abcdeé"), rng.integers(1, 6))) for _ in range(300)]
    say = lambda n: " ".join(rng.choice(vocabulary, n))
    base = say(200)
    rows = [say(int(n)) for n in rng.integers(1, 150, 40)]
    rows += [base, base, base.replace(base.split()[50], "changed", 1), f"{say(20)}\n{base[:600]}\n{say(9)}", None, "", " \t\n", "x"]
    rows += [f"{say(5)} api_key = 'AbCdEf123456' {'0123456789abcdef' * 2}", f"{say(8)}. you worthless idiot! {say(5)}", f"{say(12)}\n" * 4, "long " * 5000]
    return [*enumerate(rows), (3, rows[3]), (3, "another text under a known number"), (None, "no number")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None if k % 7 == 0 else f"s{k % 3}", 0, k, "x") for k, (i, t) in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_urls(spark):
    pages = spark.createDataFrame([("http://WWW.Example.com/en/1?x",), ("http://a.example.com/en/",), ("ftp://b.net/es/2",), ("http://c.org/free-poker/",), ("http://c.org/essex",), ("http://c.org/xxx",), ("no address",), (None,)], "url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages).collect()]
    assert got == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"), ("b.net", "/es/2", "net/es/", "block"),
        ("c.org", "/free-poker/", None, "block"), ("c.org", "/essex", None, "allow"), ("c.org", "/xxx", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_quality_counts(docs, empty, texts):
    got = collections.Counter((r.doc_id, r.n_words, r.n_dup_lines, r.n_repeat_words) for r in quality.judge_hosts(docs).collect())
    want = collections.Counter()
    for i, text in texts:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        want[i, len(words), len(lines) - len(set(lines)), len(covered)] += 1
    assert got == want
    assert quality.judge_hosts(empty).count() == 0


def test_near_copies(docs, empty, texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()

    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    want = collections.Counter((i, len(s), min((texts[k][0] for k, g in enumerate(group) if g == group[n] and texts[k][0] is not None), default=None)) for n, ((i, _), s) in enumerate(zip(texts, sets)))
    got = collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs, 3, 85).collect())
    assert got == want
    assert near_copies.near_copy_groups(empty).count() == 0


def test_saved_tables_leave_no_shuffles_behind(spark):
    shuffles = lambda: set(re.findall(r"shuffle_\d+_", spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")))
    setting, before = spark.conf.get(common._CLEAN_UP), shuffles()
    table = common.saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test")
    end = time.time() + 20
    while shuffles() - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffles() - before and table.count() == 7 and spark.conf.get(common._CLEAN_UP) == setting


def test_workers_hand_back_the_memory_that_sketches_took():
    held = lambda: int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024
    rng = np.random.default_rng(2)
    texts = pa.array([" ".join(map(str, rng.integers(0, 10**6, 600))) for _ in range(5000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(5000)), texts], ["doc_id", "text"])
    sketch = near_copies._sketches(3, False)
    next(sketch(iter([batch.slice(0, 10)])))
    common.give_back()
    before = held()
    assert sum(map(len, sketch(iter([batch])))) == 5000
    assert held() - before < 15


def test_only_sets_with_neighbours_are_carried_into_the_trees(spark):
    # Made up for the test: signatures of 16 trees with 16 bytes each; the first two agree in tree 3.
    signature = lambda k: b"".join(bytes([k, tree]) * 8 for tree in range(16))
    a, b, c = map(signature, (1, 2, 3))
    b = b[:48] + a[48:56] + b[56:]
    got = near_copies._crowded(spark.createDataFrame([(1, bytearray(a)), (2, bytearray(b)), (3, bytearray(c))], "doc_id long, data binary"))
    assert {r.doc_id: r.trees for r in got.collect()} == {1: [3], 2: [3]}


def test_near_copies_are_found_among_texts_of_one_template(spark):
    # Made up for the test: all texts share 200 words; 150 pairs share eight more, which makes them near-copies.
    template = " ".join(f"t{k}" for k in range(200))
    tail = lambda i: " ".join([f"p{i // 2}x{k}" if i < 300 else f"q{i}x{k}" for k in range(8)] + [f"r{i}x{k}" for k in range(14)])
    rows = [(i, f"{template} {tail(i)}") for i in range(4000)]
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()}
    assert got == {i: i // 2 * 2 if i < 300 else i for i in range(4000)}


def test_near_copies_link_through_texts_without_id(spark):
    # Made up for the test: each text differs from the next in one word at an end, so only neighbours are alike.
    words = [f"w{k}" for k in range(44)]
    chain = [" ".join(words[k : k + 40]) for k in range(0, 6, 2)]
    rows = [(1, chain[0]), (None, chain[1]), (2, chain[2]), (2, "a text that stands alone under a known number"), (None, chain[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = collections.Counter((r.doc_id, r.component_id, r.kept) for r in near_copies.near_copy_groups(docs, 3, 85).collect())
    assert got == collections.Counter([(1, 1, True), (None, 1, False), (2, 1, False), (2, 2, True), (None, 1, False)])
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert sorted(r.text in chain for r in kept.collect()) == [False, True]


def test_repeats(docs, empty, texts):
    data = [(t or "").encode() for _, t in texts]
    seen = collections.Counter(d[p : p + 400] for d in data for p in range(len(d) - 399))
    want = collections.Counter()
    for (i, _), d in zip(texts, data):
        gone = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - 399):
            if seen[d[p : p + 400]] > 1:
                gone[p : p + 400] = True
        want[i, len(d), int(gone.sum())] += 1
    assert collections.Counter((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans)) for r in repeats.without_repeats(docs).collect()) == want
    assert repeats.without_repeats(empty).count() == 0


def test_levels_find_what_batches_share():
    rng = np.random.default_rng(1)
    batches = [np.unique(rng.integers(0, 400, 60).astype(np.uint64)) for _ in range(9)]
    counts = collections.Counter(x for b in batches for x in b.tolist())
    assert repeats.merge_scan(batches).tolist() == sorted(x for x, n in counts.items() if n > 1)


def test_secrets_are_found_and_masked(docs, empty):
    clean = credentials.without_secrets(docs)
    assert clean.columns == docs.columns
    text = clean.where("text LIKE '%[assign]%'").collect()
    assert len(text) == 1 and text[0].text.endswith("[assign]' [hex]")
    assert credentials.without_secrets(empty).count() == 0


def test_private_keys_are_masked_whole(spark):
    # Made up for the test: random letters in the form of keys.
    letters = np.random.default_rng(4).choice(list("ABCDEFGHabcdefgh0123+/"), (4, 64))
    lines = ["".join(x) for x in letters] + ["Zm9vYmFy"]
    head, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n"
    keys = [
        "\n".join([head, *lines, end]), "\n".join([head, fields, *lines, end]), "\\n".join([head, *lines, end]), " ".join([head, *lines, end]),
        "\n".join([head, *lines]), "\r\n".join([head, *lines]), "\n".join([head, fields, *lines]), "\n> ".join([head, *lines]), head,
    ]
    rows = [(i, f"before {k}\nand some words after it") for i, k in enumerate(keys)] + [(99, f"{keys[0]}\n{keys[4]}\n{keys[0]}")]
    clean = {r.doc_id: r.text for r in credentials.without_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean.pop(99) == "\n".join(["[private_key]"] * 3)
    assert set(clean.values()) == {"before [private_key]\nand some words after it"}


def test_packing_fills_windows():
    counts = {900: 1000, 7: 3, 4096: 5, 1300: 40}
    parts, ends = collections.defaultdict(list), collections.defaultdict(list)
    for length, first, last, cut, part, sequence, offset in packing.packing_plan(counts, 4096):
        for r in range(first, last):
            parts[length, r].append((cut, part))
            ends[sequence + r - first].append((offset, part))
    assert len(parts) == sum(counts.values())
    for spans, total in [*((v, k[0]) for k, v in parts.items()), *((v, sum(n for _, n in v)) for v in ends.values())]:
        at = 0
        for start, n in sorted(spans):
            assert start == at
            at += n
        assert at == total <= 4096
    assert sum(sum(n for _, n in v) < 4096 for v in ends.values()) <= 1


def test_tokens_are_the_tokenizers_own_and_take_no_threads(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    monkeypatch.setattr(packing, "_CACHED", 1500)
    odd = [None, "", " \n", "It's so... SO,so_", "<|endoftext|> a<|endoftext|>", "\u0130x J\u030c. \u00c9t\u00e9!\x00 a\u00a0b\x85", "x" * 300 + "&&&"]
    texts = odd + [" ".join(f"Word{chr(97 + i % 26)}{'ab' * (i % 7)}{i + k}!?" for i in range(900)) for k in (0, 500, 0)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    threads = len(os.listdir("/proc/self/task"))
    found = pa.Table.from_batches(packing._tokens(path, 2, 1)(iter([batch.slice(0, 8), batch.slice(8)])))
    assert len(os.listdir("/proc/self/task")) == threads
    model = tokenizers.Tokenizer.from_file(path)
    wanted = [model.encode(x or "", add_special_tokens=False).ids + [2] for x in texts]
    assert [np.frombuffer(x, "<u2").tolist() for x in found["ids"].to_pylist()] == wanted
    assert found["tokens"].to_pylist() == [len(x) for x in wanted]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [(int(i), [float(x) for x in rng.integers(-3, 4, 4) / 8]) for i in range(120)] + [(50, [0.25] * 4), (None, [0.5] * 4), (7, None), (8, [1.0, float("nan"), 0.0, 0.0]), (9, [None] * 4)]
    good = [(i, np.floor(256 * np.array(v))) for i, v in vectors if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    want = collections.Counter()
    for a, (q, x) in enumerate(good):
        if q % 50 == 0:
            best = sorted((-int(x @ y), i) for b, (i, y) in enumerate(good) if a != b)[:5]
            want.update((q, k + 1, i, -s) for k, (s, i) in enumerate(best))
    got = nearest.top_scores(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    assert collections.Counter((r[0], r[1], r[2], r[3]) for r in got.collect()) == want


def test_vectors_with_huge_components_take_part(spark):
    vectors = [(0, [3e38, 1.0]), (1, [3e38, 0.0]), (2, [-3e38, 0.0]), (3, [0.0, 2.0]), (4, [1e308, 0.0]), (5, [float("inf"), 0.0])]
    got = nearest.top_scores(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [(r.vec_id, r.score) for r in got.orderBy("rank").collect()] == [(1, 2**63 - 1024), (4, 2**63 - 1024), (3, 2**17), (2, -(2**63))]


def test_mixing_meets_targets(docs, empty):
    plan = mixing.mixing_plan(docs.select("doc_id", "source", mixing.word_count("text").alias("size"))).collect()
    by = collections.defaultdict(int)
    for r in plan:
        words = sum(u.words for u in r.uses)
        assert words <= 3 * r["size"] and all(0 <= u.position <= 1 for u in r.uses)
        by[r.source, r.target] += words
    assert all(abs(n - target) <= 1 for (_, target), n in by.items())
    assert mixing.mixed(empty).count() == 0


def test_toxicity_learns_from_document_labels(spark, empty):
    rng = np.random.default_rng(2)
    words = ["amber", "brook", "cedar", "delta", "ember", "fjord", "grove", "heath"]
    # Made up for the test: every toxic document has one sentence with an insult.
    rows = [(i, ". ".join([" ".join(rng.choice(words, 6)) for _ in range(4)] + (["you utter moron"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(200)]
    data = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    weights = toxicity.fit_toxicity(data.drop("toxic"), data.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0)
    for r in toxicity.with_toxicity(data, weights).collect():
        assert (r.toxicity.score >= 0.5) == (r.toxic == 1)
        assert [r.text[s.start : s.end] for s in r.toxicity.spans] == (["you utter moron"] if r.toxic else [])
    assert toxicity.with_toxicity(empty, weights).count() == 0


@pytest.mark.parametrize("letters, gap, stop, insult", [("天地山水火木金土日月人口手足", "", "。", "你是白痴"), ("абвгдежзиклмнопрст", " ", ". ", "недоумок"), ("กขคงจฉชซณดตถทธน", "", "\n", "ไอ้โง่เง่า")])
def test_toxicity_reads_whole_words_of_any_script(spark, letters, gap, stop, insult):
    rng = np.random.default_rng(6)
    # Made up for the test: every toxic document has one sentence with an insult, behind the same first letters as others.
    say = lambda: gap.join("".join(rng.choice(list(letters), 6)) for _ in range(3))
    rows = [(i, stop.join([say(), letters[:3] + say() + (insult if i % 4 == 0 else ""), say()]), int(i % 4 == 0)) for i in range(240)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.fit_toxicity(data.drop("toxic"), data.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0)
    for r in toxicity.with_toxicity(data, weights).where("doc_id % 5 = 0").collect():
        assert (r.toxicity.score >= 0.5) == (r.toxic == 1)
        said = [r.text[s.start : s.end].rstrip(stop) for s in r.toxicity.spans]
        assert any(insult in s for s in said) == (r.toxic == 1) and not any(stop in s for s in said)


def test_toxicity_reads_texts_in_little_memory():
    texts = pa.array(["some words of a text. " * 150] * 1500)
    toxicity.sentences(["a"])
    tracemalloc.start()
    for _, part in toxicity.pieces(texts):
        toxicity.sentences(part)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40e6


def test_toxic_limit_meets_recall_and_spares_clean_texts(spark):
    limit = lambda bad, good: toxicity.toxic_above(spark.createDataFrame([*((x, 1) for x in bad), *((x, 0) for x in good)], "score double, toxic int"))
    bad, good = [0.1 + k / 200 for k in range(100)], [k / 10_000 for k in range(1000)]
    cut = limit(bad, good)
    assert sum(x > cut for x in bad) >= 89 and sum(x > cut for x in good) <= 20
    assert limit([0.9] * 20, good) == 0.5
    assert limit([0.01] * 20, [0.01] * 20) == 0.01  # scores that tell nothing remove nothing
    assert limit([], good) == 0.5


def test_stages_take_odd_rows(spark, docs, sf0001):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf0001)
        assert kept.columns == docs.columns
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, sf0001)
    assert pieces.agg(F.max("length")).first()[0] <= 4096


def test_text_around_key_markers_stays():
    rules = {rule.kind: re.compile(rule.pattern) for rule in credentials.MORE_RULES}
    # Made up: prose that names both markers, and an address beside a very long word.
    text = "It opens with -----BEGIN PRIVATE KEY----- and, some lines later, ends with -----END PRIVATE KEY----- as usual."
    assert rules["private_key"].sub("#", text) == text.replace("-----BEGIN PRIVATE KEY-----", "#")
    assert rules["login_url"].findall("x" * 1_000_000 + " ftp://me:pass@host") == ["ftp://me:pass@"]
