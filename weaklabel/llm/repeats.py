"""Removal of long byte strings that occur more than once in a corpus.

The suffixes of all texts are compared by a distributed merge sort.  Three things keep it small:

* Only anchors take part: of every 200-byte window, the position in its first part whose
  next bytes hash lowest.  Equal windows have equal anchors, so nothing is missed.
* Anchors whose next bytes occur nowhere else drop out before any text is exchanged.
* Tasks sort their suffixes into runs and send them front-coded: each suffix as the length
  it shares with the one before, and the rest.  Runs are merged by a loser tree that
  compares shared lengths first and never reads a known common prefix again.

Neighbours in the merged order tell which windows around an anchor repeat.  Where they
leave it open, because one neighbour shares more on the left and another more on the
right, the windows themselves are compared by a 128-bit hash.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weaklabel.llm.groups import whole_cells
from weaklabel.llm.tables import corpus_table, unused, written
from weaklabel.llm.textbytes import Hasher, ranges, slices, utf8

LENGTH = 200
# An anchor lies within the first REACH positions of its windows, so it shares at least
# PREFIX bytes with the same anchor of an equal window.
REACH, GRAM = 120, 16
PREFIX = LENGTH - REACH + 1
# Suffixes sorted into one run, and sampled suffixes per partition to divide them evenly.
RUN_ROWS = 50_000
SAMPLES = 32
# Suffixes merged in one partition, on average at most.
PART_SUFFIXES = 1_000_000
# Windows of a group that are hashed and compared at once.
WINDOWS = 250_000

_HASH, _CHECK = Hasher(), Hasher(1)


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all windows: position, first and last window, and hash of the next bytes."""
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    if not counts.sum():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    prefixes = _HASH.prefixes(data)
    at = np.arange(len(data) - GRAM + 1)
    rank = (_HASH.between(prefixes, at, at + GRAM) & np.uint64(0xFFFFFFFF << 32)) | at.astype(np.uint64)
    rank = np.concatenate([rank, np.full(-len(rank) % REACH, 2**64 - 1, np.uint64)]).reshape(-1, REACH)
    ahead = np.minimum.accumulate(rank, axis=1).ravel()
    behind = np.minimum.accumulate(rank[:, ::-1], axis=1)[:, ::-1].ravel()
    window = ranges(offsets[:-1], counts)
    lowest = np.minimum(behind[window], ahead[window + REACH - 1]) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    last = np.append(first[1:], len(lowest)) - 1
    anchor = lowest[first].astype(np.int64)
    return anchor, window[first], window[last], _HASH.between(prefixes, anchor, anchor + PREFIX)


def _repeated_anchors(texts: DataFrame) -> DataFrame:
    """Rows (key, anchors) of the anchors whose next bytes occur more than once.

    An anchor is packed as its position, the distance back to its first window and that to
    its last.  Within a batch only one row per hash asks for partners elsewhere; the others
    know theirs already and travel under a hash of their own, so no hash gathers many rows.
    """

    def find(batches):
        for batch in batches:
            keys, (data, offsets) = batch.column(0).to_numpy(), utf8(batch.column(1))
            found = []
            for i, j in slices(offsets, 1 << 20):
                own = offsets[i : j + 1] - offsets[i]
                anchor, first, last, code = _anchors(data[offsets[i] : offsets[j]], own)
                text = np.searchsorted(own, anchor, "right") - 1
                found.append((code, keys[i + text], (anchor - own[text]) << 16 | (anchor - first) << 8 | anchor - last))
            code, key, packed = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
            _, first, place, count = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
            known = count[place] > 1
            rest = known.copy()
            rest[first] = False
            code = code.view(np.int64).copy()
            code[rest] = (key[rest] * 31 + packed[rest]) * -7046029254386353131
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(key), pa.array(packed), pa.array(known + 1)], ["code", "key", "anchor", "n"])

    rows = texts.mapInArrow(find, "code bigint, key bigint, anchor bigint, n bigint")
    return rows.withColumn("n", F.sum("n").over(Window.partitionBy("code"))).where("n > 1").groupBy("key").agg(
        F.collect_set("anchor").alias("anchors"))


def _suffixes(key: int, text: bytes, anchors: list[int]) -> Iterator[tuple[bytes, int, int, int]]:
    """The LENGTH bytes from each anchor on, followed by those before it in reverse; the
    document's key, the packed anchor, and how many of the bytes are the text's own."""
    for packed in anchors:
        at, back = packed >> 16, packed >> 8 & 255
        yield text[at : at + LENGTH].ljust(LENGTH, b"\0") + text[at - back : at][::-1], key, packed, min(LENGTH, len(text) - at)


def _shared(rows: list[tuple]) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before."""
    out = np.zeros(len(rows), np.int64)
    width = LENGTH + REACH
    for i in range(0, len(rows), 10_000):
        some = rows[max(0, i - 1) : i + 10_000]
        table = np.frombuffer(b"".join(r[0].ljust(width, b"\0") for r in some), np.uint8).reshape(-1, width)
        apart = table[1:] != table[:-1]
        size = np.array([len(r[0]) for r in some])
        equal = np.where(apart.any(axis=1), apart.argmax(axis=1), width)
        out[i + (i == 0) : i + len(some) - (i > 0)] = np.minimum(equal, np.minimum(size[1:], size[:-1]))
    return out


def _packed_run(rows: list[tuple], shared: np.ndarray) -> bytes:
    shared = shared.copy()
    shared[0] = 0
    rest = [r[0][n:] for r, n in zip(rows, shared.tolist())]
    columns = [shared.astype("<u2"), np.array([len(r) for r in rest], "<u2"), np.array([r[3] for r in rows], "<u2"),
               np.array([r[1] for r in rows], "<i8"), np.array([r[2] for r in rows], "<i8")]
    return b"".join(c.tobytes() for c in columns) + b"".join(rest)


def _unpacked_run(data: bytes, n: int) -> Iterator[tuple[int, tuple[bytes, int, int, int]]]:
    """The suffixes of a run with the lengths they share with the one before."""
    shared, size, own = (np.frombuffer(data, "<u2", n, 2 * n * i).tolist() for i in range(3))
    key, packed = (np.frombuffer(data, "<i8", n, 6 * n + 8 * n * i).tolist() for i in range(2))
    at, text = 22 * n, b""
    for i in range(n):
        text = text[: shared[i]] + data[at : at + size[i]]
        at += size[i]
        yield shared[i], (text, key[i], packed[i], own[i])


def _common(a: bytes, b: bytes, n: int = 0) -> int:
    """Length of the common prefix of two strings that share the first ``n`` bytes."""
    most = min(len(a), len(b))
    while n < most and a[n : n + 32] == b[n : n + 32]:
        n += 32
    while n < most and a[n] == b[n]:
        n += 1
    return min(n, most)


def merged(runs: list[Iterator[tuple[int, tuple]]]) -> Iterator[tuple[int, tuple]]:
    """Merge sorted runs; every item comes with the length it shares with the item before.

    Each run's head carries the length it shares with the last item put out.  Of two heads,
    the one that shares more is smaller, without a look at the bytes.  Only heads that
    share equally much are compared, from there on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    shared, head = [0] * leaves, [None] * leaves
    for i, run in enumerate(runs):
        shared[i], head[i] = next(run, (0, None))

    def winner(a: int, b: int) -> tuple[int, int]:
        if head[b] is None or head[a] is not None and shared[a] > shared[b]:
            return a, b
        if head[a] is None or shared[b] > shared[a]:
            return b, a
        x, y = head[a][0], head[b][0]
        n = _common(x, y, shared[a])
        first, second = (a, b) if x[n : n + 1] <= y[n : n + 1] else (b, a)
        shared[second] = n
        return first, second

    losers, best = [0] * leaves, list(range(leaves))
    level = leaves
    while level > 1:
        level //= 2
        pairs = [winner(best[2 * i], best[2 * i + 1]) for i in range(level)]
        best = [p[0] for p in pairs]
        losers[level : 2 * level] = [p[1] for p in pairs]
    top = best[0]
    while head[top] is not None:
        yield shared[top], head[top]
        shared[top], head[top] = next(runs[top], (0, None))
        node = (top + leaves) // 2
        while node:
            top, losers[node] = winner(top, losers[node])
            node //= 2


def _settle(group: list[tuple], shared: list[int], open_end: bool) -> Iterator[tuple[bytes | None, int, int, int, int]]:
    """Which windows repeat around a group of suffixes with a common prefix.

    Rows (window hash, key, first window, number of windows, occurrences).  A window is
    named by its distance d before the anchor: it repeats where a neighbour shares d bytes
    on the left and LENGTH - d on the right.  Windows that neighbours leave open are hashed
    and compared within the group.  Only where the group may go on in another partition
    (``open_end``) do hashes leave the task.
    """
    covers, reach = [[] for _ in group], [0] * len(group)
    for i in range(1, len(group)):
        (x, _, _, own_x), (y, _, _, own_y), n = group[i - 1], group[i], shared[i]
        right = min(n, own_x, own_y)
        left = n - LENGTH if n >= LENGTH else _common(x[LENGTH:], y[LENGTH:])
        for k in (i - 1, i):
            covers[k].append((LENGTH - min(right, LENGTH), left))
            reach[k] = max(reach[k], n)
    lowest, highest = (0, REACH) if open_end else (REACH, -1)
    for (_, key, packed, _), cover, most in zip(group, covers, reach):
        at, far, near = packed >> 16, packed >> 8 & 255, packed & 255
        left = max(near, LENGTH - most)  # the windows from here on may repeat
        for a, b in sorted((max(a, near), min(b, far)) for a, b in cover):
            if a <= b:
                yield None, key, at - b, b - a + 1, 2
                if left < a:
                    lowest, highest = min(lowest, left), max(highest, a - 1)
                left = max(left, b + 1)
        if left <= far:
            lowest, highest = min(lowest, left), max(highest, far)
    # Equal windows have their anchor at the same distance, so distances can be taken in turn.
    step = max(1, WINDOWS // len(group))
    for d in range(lowest, highest + 1, step):
        yield from _counted(group, covers, d, min(d + step - 1, highest), open_end)


def _counted(group: list[tuple], covers: list[list], lowest: int, highest: int, open_end: bool):
    """The rows of ``_settle`` for windows at distances [lowest, highest], by their hashes."""
    # A suffix equal to the one before is settled by it and adds no window.
    fresh = [i for i in range(len(group)) if not i or group[i][::3] != group[i - 1][::3]]
    group, covers = [group[i] for i in fresh], [covers[i] for i in fresh]
    keys, ats, fars, nears = np.array([(r[1], r[2] >> 16, r[2] >> 8 & 255, r[2] & 255) for r in group]).T
    first, counts = np.maximum(nears, lowest), np.maximum(np.minimum(fars, highest) - np.maximum(nears, lowest) + 1, 0)
    row, distance = np.repeat(np.arange(len(group), dtype=np.int32), counts), ranges(first, counts).astype(np.int16)
    codes, done = np.empty((2, len(row)), np.uint64), 0
    for i in range(0, len(group), 3000):
        texts = [r[0][LENGTH:][::-1] + r[0][:LENGTH] for r in group[i : i + 3000]]
        data, n = np.frombuffer(b"".join(texts), np.uint8), int(counts[i : i + 3000].sum())
        own = row[done : done + n]
        start = np.cumsum([0, *map(len, texts)])[own - i] + fars[own] - distance[done : done + n]
        for code, h in zip(codes, (_HASH, _CHECK)):
            code[done : done + n] = h.between(h.prefixes(data), start, start + LENGTH)
        done += n
    order = np.lexsort(codes)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (codes[:, order[1:]] == codes[:, order[:-1]]).all(axis=0)
    repeated = np.zeros(len(order), bool)
    repeated[order] = same[1:] | same[:-1]
    settled = np.zeros(len(order), bool)
    for i in range(2):
        a, b = np.array([c[i] if i < len(c) else (1, 0) for c in covers]).T
        settled |= (distance >= a[row]) & (distance <= b[row])
    new = np.flatnonzero(repeated & ~settled)
    runs = np.flatnonzero(np.concatenate([[True], (np.diff(new) > 1) | (np.diff(row[new]) > 0)])) if len(new) else new
    for i, n in zip(new[runs].tolist(), np.diff([*runs, len(new)]).tolist()):
        yield None, int(keys[row[i]]), int(ats[row[i]] - distance[i]) - n + 1, n, 2
    if open_end:
        for i in order[~same[:-1]].tolist():  # one row for each different window
            yield codes[:, i].tobytes(), int(keys[row[i]]), int(ats[row[i]] - distance[i]), 1, 1 + int(repeated[i])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Rows (key, windows) with the windows of LENGTH bytes that also start anywhere else, as
    (first, number) ranges; ``texts`` has columns key and text (binary)."""
    spark = texts.sparkSession
    anchors = written(_repeated_anchors(texts), "repeated-anchors")
    total = anchors.agg(F.sum(F.size("anchors"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_SUFFIXES))
    share = int(min(1.0, SAMPLES * parts / max(total, 1)) * (1 << 30)) + 1
    # Suffixes are drawn, not texts: a long text gives no more than its part.
    some = F.filter("anchors", lambda a: F.pmod(F.xxhash64("key", a), F.lit(1 << 30)) < share)
    drawn = written(anchors.withColumn("anchors", some).where(F.size("anchors") > 0), "sampled-anchors")

    def sample(batches):
        for batch in batches:
            rows = [s for row in zip(*(c.to_pylist() for c in batch.columns)) for s in _suffixes(*row)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.int64(), pa.int64()))], ["text", "key", "anchor"])

    ordered = sorted((bytes(t), k, a) for t, k, a in texts.join(drawn, "key").select("key", "text", "anchors").mapInArrow(
        sample, "text binary, key bigint, anchor bigint").collect())
    borders = spark.sparkContext.broadcast([ordered[len(ordered) * i // parts] for i in range(1, parts)] if ordered else [])

    def send(batches):
        def run(rows):
            rows.sort()
            shared = _shared(rows)
            cuts = [0, *(bisect_left(rows, b) for b in borders.value), len(rows)]
            own = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            data = [_packed_run(rows[a:b], shared[a:b]) for _, a, b in own]
            return pa.RecordBatch.from_arrays(
                [pa.array([p for p, *_ in own], pa.int32()), pa.array([b - a for _, a, b in own], pa.int32()), pa.array([len(d) for d in data], pa.int32()),
                 pa.array([pa.compress(d, "zstd", asbytes=True) for d in data], pa.binary())], ["part", "n", "size", "run"])

        rows = []
        for batch in batches:
            for key, text, own in zip(*(batch.column(i) for i in range(3))):
                rows += _suffixes(key.as_py(), _text(text.as_py()), own.as_py())
                if len(rows) >= RUN_ROWS:
                    yield run(rows)
                    rows = []
        if rows:
            yield run(rows)

    def merge(batches):
        for table in whole_cells(batches):
            part = table.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            for i, j in zip(edges, edges[1:]):
                runs = [_unpacked_run(pa.decompress(r["run"], r["size"], "zstd", asbytes=True), r["n"]) for r in table.slice(i, j - i).to_pylist()]
                yield from _batches(_grouped(merged(runs)))

    runs = _packed(texts).join(anchors, "key").select("key", "text", "anchors").mapInArrow(send, "part int, n int, size int, run binary")
    found = runs.repartitionById(parts, "part").sortWithinPartitions("part").mapInArrow(merge, "code binary, key bigint, first bigint, windows int, n int")
    return found.withColumn("n", F.sum("n").over(Window.partitionBy("code"))).where("n > 1").groupBy("key").agg(
        F.collect_list(F.struct("first", "windows")).alias("windows"))


def _grouped(items: Iterator[tuple[int, tuple]]) -> Iterator[tuple]:
    """Settle each group of suffixes that share PREFIX bytes; the first and last are open."""
    group, shared, first = [], [], True
    for n, item in items:
        if group and n < PREFIX:
            if first or len(group) > 1:
                yield from _settle(group, shared, first)
            group, shared, first = [], [], False
        group.append(item)
        shared.append(n)
    if group:
        yield from _settle(group, shared, True)


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches.  Settled windows get a code of their own, as they need no count."""
    columns = [[] for _ in range(5)]
    types = (pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
    out = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["code", "key", "first", "windows", "n"])
    for code, key, first, windows, n in rows:
        for column, value in zip(columns, (code or key.to_bytes(8, "little", signed=True) + first.to_bytes(5, "little"), key, first, windows, n)):
            column.append(value)
        if len(columns[0]) >= 50_000:
            yield out()
            columns = [[] for _ in range(5)]
    yield out()


def _packed(texts: DataFrame) -> DataFrame:
    """``texts`` with the text compressed, for joins that move all texts."""
    place = texts.columns.index("text")

    def pack(batches):
        for batch in batches:
            data = [None if t is None else len(t).to_bytes(5, "little") + pa.compress(t, "zstd", asbytes=True) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, "text", pa.array(data, pa.binary()))

    return texts.mapInArrow(pack, texts.schema)


def _text(packed: bytes | None) -> bytes:
    return b"" if packed is None else pa.decompress(packed[5:], int.from_bytes(packed[:5], "little"), "zstd", asbytes=True)


def without_repeats(documents: DataFrame, text: str = "text", item: str = "doc_id",
                    names: tuple[str, ...] = ("n_bytes", "n_removed", "n_spans", "kept"), as_text: bool = False) -> DataFrame:
    """``documents`` with its texts' size in bytes, the bytes removed, the number of removed
    stretches, and the remaining bytes.

    Every byte goes that lies in a string of LENGTH bytes which also starts anywhere else,
    in the same text or another.  A null text is empty.  Repeated rows are copies of each
    other, so all of them lose the text.  The text column itself is left out.  ``as_text``
    gives the remaining bytes as a string, without characters that a cut has split.
    """
    own = {c: f"own_{i}" for i, c in enumerate(documents.columns) if c != text}
    keyed = documents.withColumnsRenamed(own | {text: "text"}).withColumn("key", F.xxhash64(own[item], "text")).withColumn(
        "text", F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    windows = written(repeated_windows(keyed.select("key", "text")), "repeated-windows")
    joined = _packed(keyed).join(windows, "key", "left").select(*own.values(), "text", "windows")
    fields = [T.StructField(names[0], T.LongType()), T.StructField(names[1], T.LongType()), T.StructField(names[2], T.LongType()), T.StructField(names[3], T.StringType() if as_text else T.BinaryType())]

    def cut(batches):
        for batch in batches:
            rows = []
            for packed, windows in zip(batch.column(len(own)), batch.column(len(own) + 1)):
                data, kept, end, spans = _text(packed.as_py()), [], 0, 0
                for first, last in sorted((w["first"], w["first"] + w["windows"] - 1 + LENGTH) for w in windows.as_py() or ()):
                    if first > end or not spans:
                        kept.append(data[end:first])
                        spans += 1
                    end = max(end, last)
                rest = b"".join([*kept, data[end:]])
                rows.append((len(data), len(data) - len(rest), spans, rest.decode("utf-8", "ignore") if as_text else rest))
            new = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(own)], *new], [*batch.schema.names[: len(own)], *names])

    schema = T.StructType([f for f in joined.schema.fields if f.name in own.values()] + fields)
    return joined.mapInArrow(cut, schema).withColumnsRenamed({new: old for old, new in own.items()})


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it repeats elsewhere, and the digest of what is left."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def with_repeats_cut(documents: DataFrame, text: str = "text", item: str = "doc_id") -> DataFrame:
    """``documents`` with the repeated strings cut from their texts.  Characters that a cut
    splits go as a whole; null texts stay null."""

    missing = unused(documents, "missing")
    names = tuple(unused(documents, n) for n in ("n_bytes", "n_removed", "n_spans", "kept"))
    cut = without_repeats(documents.withColumn(missing, F.col(text).isNull()), text, item, names, as_text=True)
    return cut.withColumn(text, F.when(~F.col(missing), F.col(names[3]))).select(*documents.columns)
