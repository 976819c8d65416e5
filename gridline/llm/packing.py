"""Packing documents into fixed token windows: bitset subset sums pick the lengths that fill each window."""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from string import ascii_letters, ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.common import running_total, saved, table, text_bytes, tidy

_CACHED = 400_000
#: Words of so much text are looked up at once.
_PIECE_BYTES = 1 << 21


def _pieces(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` cut after every text that fills up a piece."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    full = np.cumsum(sizes) // _PIECE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(full, prepend=0)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def _parted(model) -> bool:
    """Whether ``model`` encodes letters and the marks after them apart, and capitals as small letters."""
    cut, fold = model.pre_tokenizer, model.normalizer
    ids = lambda text: model.encode(text, add_special_tokens=False).ids
    if cut is None or fold is None or any(t.content[:1].isalpha() for t in model.get_added_tokens_decoder().values()):
        return False
    whole = [(ascii_lowercase, (0, 26))]
    if any(cut.pre_tokenize_str(fold.normalize_str(x)) != whole for x in (ascii_lowercase, ascii_uppercase)):
        return False
    return all(len(cut.pre_tokenize_str("a" + m)) == 2 and ids("a" + m) == ids("a") + ids(m) for m in punctuation)


def _parts(words: pa.Array) -> pa.Array:
    """First the small letters of all words that are ASCII letters with marks after them, or the whole word; then all words' marks."""
    letters = pc.ascii_rtrim(words, characters=punctuation)
    plain = pc.ascii_is_alpha(letters)
    marks = pc.ascii_ltrim(words, characters=ascii_letters)
    return pa.concat_arrays([pc.if_else(plain, pc.ascii_lower(letters), words), pc.if_else(plain, marks, "")])


def _encoded(model, gap: int, plain: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all these words, and how many each has. ``plain`` ones are all small letters, ready for the model itself.

    The others are encoded many in a call, parted by line feeds, whose token is ``gap``.
    """
    merge = model.model.tokenize
    runs = [[t.id for t in merge(w)] for w in plain]
    calls = ("\n".join([*others[at : at + 1000], ""]) for at in range(0, len(others), 1000))
    found = np.concatenate([np.zeros(0, "<u4"), *(np.array(model.encode_batch_fast([x], add_special_tokens=False)[0].ids, "<u4") for x in calls)])
    sizes = np.diff(np.flatnonzero(found == gap), prepend=-1) - 1
    return np.append(np.fromiter(chain.from_iterable(runs), "<u4"), found[found != gap]), np.append(np.fromiter(map(len, runs), np.int64), sizes)


def _joined(values: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values``, of these sizes, in the given order, and where each of them ends."""
    took = sizes[order]
    ends = np.cumsum(took)
    return values[np.repeat((np.cumsum(sizes) - sizes)[order] - ends + took, took) + np.arange(took.sum())], ends


def _tokens(path: str, end: int, column: int) -> callable:
    """Adds each text's token ids as 16 or 32-bit little-endian integers, ending with ``end``, and their number.

    Tokens never cross white space, so words, or their letters and marks where the
    tokenizer parts these, are encoded once and then looked up.
    """

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import AddedToken, Tokenizer

        # A task has one core; the tokenizer's threads would compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = Tokenizer.from_file(path)
        kind = "<u2" if model.get_vocab_size() <= 1 << 16 else "<u4"
        parted = _parted(model)
        # No word holds a line feed, so as a token of its own it parts words that are encoded in one call.
        model.add_tokens([AddedToken("\n", normalized=False)])
        gap = model.token_to_id("\n")
        numbers: dict[str, int] = {}
        sizes, tokens = np.zeros(0, np.int64), np.zeros(0, kind)
        for batch in batches:
            for rows in _pieces(batch, column):
                texts = pc.ascii_split_whitespace(pc.fill_null(rows.column(column), ""))
                words = texts.flatten().dictionary_encode()
                parts = (_parts(words.dictionary) if parted else words.dictionary).dictionary_encode()
                names = parts.dictionary.to_pylist()
                new = [w for w in names if w not in numbers]
                if len(numbers) + len(new) > _CACHED:
                    numbers, new, sizes, tokens = {}, names, sizes[:0], tokens[:0]
                plain, others = [], []
                for w in new:
                    (plain if parted and w.isascii() and w.isalpha() and w.islower() else others).append(w)
                numbers.update(zip(chain(plain, others), range(len(numbers), len(numbers) + len(new))))
                more, took = _encoded(model, gap, plain, others)
                tokens, sizes = np.append(tokens, more.astype(kind)), np.append(sizes, took)
                of_words = np.fromiter(map(numbers.__getitem__, names), np.int64, len(names))[parts.indices.to_numpy()]
                of_words = of_words.reshape(2 if parted else 1, -1).T
                own, _ = _joined(tokens, sizes, of_words.ravel())
                # The end of a text counts as one more word.
                last = np.cumsum(pc.list_value_length(texts).to_numpy())
                order = np.insert(words.indices.to_numpy(), last, len(words.dictionary))
                ids, ends = _joined(np.append(own, np.array([end], kind)), np.append(sizes[of_words].sum(axis=1), 1), order)
                bounds = np.concatenate([[0], ends[last + np.arange(len(last))]])
                ids = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((bounds * ids.itemsize).astype(np.int32)), pa.py_buffer(ids)])
                yield rows.drop_columns([batch.schema.names[column]]).append_column("ids", ids).append_column("tokens", pa.array(np.diff(bounds)))

    return encode


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """Which of the lengths, at most as often as ``counts`` has them, add up closest to ``room`` without passing it.

    Bit n of ``sums`` says whether n can be reached; each step of the dynamic
    program is kept, so that the counts can be traced back.
    """
    sums, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, some = min(counts[length], room // length), 1
        while left > 0 and not sums >> room & 1:
            some = min(some, left)
            steps.append((sums, length, some))
            sums |= sums << length * some & mask
            left, some = left - some, some * 2
        if sums >> room & 1:
            break
    at, used = sums.bit_length() - 1, defaultdict(int)
    for before, length, some in reversed(steps):
        if not before >> at & 1:
            at -= length * some
            used[length] += some
    return dict(used)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, last, cut, part, sequence, offset).

    Piece number r of a length, from first to last - 1, puts ``part`` of its
    tokens from ``cut`` on at ``offset`` of sequence ``sequence + r - first``.
    Each pattern starts with the longest piece left, takes the lengths that fill
    the rest best, and is used as long as they last. If room remains, another
    piece is cut to fill it; what is left of that is a shorter piece. So only the
    last sequence can end early. The plan's size depends on the number of
    different lengths, not on the number of documents.
    """
    pool = {x: [(x, 0, 0, n)] for x, n in counts.items() if n > 0}
    left = {x: n for x, n in counts.items() if n > 0}
    plan, sequence = [], 0

    def take(length: int, many: int, offset: int, part: int) -> None:
        """Places ``part`` of ``many`` pieces; the rest of each returns to the pool."""
        start, left[length] = sequence, left[length] - many
        while many:
            whole, cut, first, last = pool[length].pop()
            used = min(many, last - first)
            if first + used < last:
                pool[length].append((whole, cut, first + used, last))
            plan.append((whole, first, first + used, cut, part, start, offset))
            if part < length:
                pool.setdefault(length - part, []).append((whole, cut + part, first, first + used))
                left[length - part] = left.get(length - part, 0) + used
            start, many = start + used, many - used
        if not left[length]:
            del left[length], pool[length]

    while left:
        longest = max(left)
        rest = {x: n - (x == longest) for x, n in left.items()}
        pattern = defaultdict(int, best_fill(rest, capacity - longest))
        pattern[longest] += 1
        room = capacity - sum(x * n for x, n in pattern.items())
        cut = max((x for x in left if x > room and left[x] > pattern[x]), default=0) if room else 0
        needed = {x: n + (x == cut) for x, n in pattern.items()} | ({cut: pattern[cut] + 1} if cut else {})
        times = min(left[x] // n for x, n in needed.items() if n)
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            for _ in range(n):
                take(length, times, offset, length)
                offset += length
        if cut:
            take(cut, times, offset, room)
        sequence += times
    return plan


def _placed(plan: list[tuple]) -> callable:
    """Gives each piece (length, number) the parts it is cut into."""
    edges, parts = {}, {}
    for length in {p[0] for p in plan}:
        own = [p for p in plan if p[0] == length]
        edges[length] = sorted({e for p in own for e in p[1:3]})
        parts[length] = [[] for _ in edges[length]]
        for _, first, last, cut, part, sequence, offset in own:
            for k in range(bisect_right(edges[length], first) - 1, bisect_right(edges[length], last - 1)):
                parts[length][k].append((cut, part, sequence - first, offset))

    @F.arrow_udf("array<struct<start:long,length:long,sequence_id:long,offset:long>>")
    def place(starts: pa.Array, lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        rows = []
        for start, length, r in zip(starts.to_pylist(), lengths.to_pylist(), numbers.to_pylist()):
            own = parts[length][bisect_right(edges[length], r) - 1]
            rows.append([{"start": start + c, "length": n, "sequence_id": s + r, "offset": o} for c, n, s, o in own])
        return pa.array(rows, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "sequence_id", "offset")])))

    return place


def packed(docs: DataFrame, tokenizer: str, end: int, capacity: int = 4096) -> DataFrame:
    """All tokens of ``docs`` in sequences of at most ``capacity``: one row per piece of a document.

    ``tokenizer`` is a file every executor can read, of a model whose tokens don't
    cross white space; ``end`` follows each text. Returns doc_id, start, length,
    ids (binary, little-endian 32-bit integers), doc_tokens, sequence_id and
    offset. Null and empty texts are the end token alone. Documents are first cut
    into full sequences and one rest; the rests are packed by length.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = saved(rows.mapInArrow(_tokens(tokenizer, end, 2), "row long, doc_id long, ids binary, tokens long"), "tokens")
    starts = F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(capacity).cast("long"))
    pieces = rows.select("row", "tokens", F.explode(starts).alias("start")).select("row", "start", F.least(F.lit(capacity), F.col("tokens") - F.col("start")).cast("long").alias("length"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    place = _placed(packing_plan(counts, capacity))
    pieces = running_total(pieces, ["length"], ["row", "start"], F.lit(1), "number")
    placed = pieces.select("row", F.explode(place("start", "length", "number")).alias("part")).groupBy("row").agg(F.collect_list("part").alias("parts"))

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            for part in _pieces(batch, batch.schema.names.index("ids")):
                data, bounds = text_bytes(part["ids"])
                owner, tokens = pc.list_parent_indices(part["parts"]), part["tokens"]
                start, length, sequence, offset = part["parts"].flatten().flatten()
                width = int(bounds[1]) // tokens[0].as_py()
                sizes = length.to_numpy()
                ends = np.cumsum(sizes)
                first = bounds[owner.to_numpy()] // width + start.to_numpy()
                ids = data.view(f"<u{width}")[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])].astype("<u4")
                ids = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(owner), start, length, ids, tokens.take(owner), sequence, offset], names)

    return rows.join(placed, "row").mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Which part of which document goes where in the training sequences? One row per piece, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packed(table(spark, root, "documents"), tokenizer, end=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
