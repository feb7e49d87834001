"""Exact substring de-duplication with suffix arrays, over a whole corpus.

A byte is removed if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Whole-corpus suffix arrays don't fit a task, so strings that
may be equal are first brought together by content:

1. Each window of ``length`` bytes is named by its smallest hash of ANCHOR bytes.  Equal
   windows have equal names, and neighbouring windows mostly share theirs, so a text is a
   short list of segments, each a run of windows with one name.
2. Names that a single document holds are settled.  Segments with shared names are sent
   to the task of their name, equal ones once per chunk of documents.  Where a passage of
   many documents begins or ends, each segment also holds text of its own document; so
   segments of names with more than MOST_SEGMENTS are split into their windows, and of
   each window only a 128-bit fingerprint is sent, once per chunk.
3. There, a suffix array over the distinct segments of many names puts equal windows next
   to each other, and the smallest document id of each run of equal windows is found.  For
   fingerprints, sorting does the same.
4. One bit per window returns to the documents, where covered bytes are removed.

Hashes of names only decide what is compared.  Documents are dealt to chunks
of bounded size, and a window that many documents hold reaches a task once per chunk, or
within at most MOST_SEGMENTS segments.

Defined results: null counts as empty; texts shorter than ``length`` stay; rows that
share an id, or have none, are never repeats of one another, and a repeat within one
document stays.  Rows without an id come before all others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.suffix_array import suffixes_by_prefix

LENGTH = 50

#: Stands for a missing id, below all others.
NO_ID = -(2**63)

#: Bytes hashed at each position; long enough to be rare unless text repeats.
ANCHOR = 24

#: Windows of one segment at most, one bit each.
MOST_WINDOWS = 64

#: Segments of one name, over all documents, that are compared by a suffix array (below 255).
MOST_SEGMENTS = 250

#: Text bytes of a chunk of documents, and of the text whose names one task compares.
CHUNK_BYTES, NAMES_BYTES = 4 << 20, 32 << 20

#: Text of one suffix array; a name's segments are never parted.
TEXT_BYTES = 1 << 20

#: What the tasks that compare segments get from each chunk.
SEGMENTS = pa.schema([("chunk", pa.int64()), ("task", pa.int64()), ("names", pa.binary()), ("ids", pa.binary()),
                      ("contents", pa.list_(pa.binary())), ("prints", pa.binary()), ("print_ids", pa.binary())])


class Chunk:
    """The segments of a chunk's documents, the same whenever it is built anew."""

    def __init__(self, table: pa.Table, length: int, tasks: int):
        ids = table["id"].to_numpy()
        texts = [x or b"" for x in table["bytes"].to_pylist()]
        order = sorted(range(len(texts)), key=lambda k: (ids[k], texts[k]))
        self.order, self.ids = order, ids[order]
        self.length, self.tasks = length, tasks
        self.sizes = np.array([len(texts[k]) for k in order], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.raw = b"".join(texts[k] for k in order)
        names = self._names()
        windows = len(names)
        new = np.ones(windows, bool)
        new[1:] = names[1:] != names[:-1]
        begins = self.ends - self.sizes
        for edge in (begins, np.maximum(begins, self.ends - length + 1)):  # where a text begins, and where its windows end
            new[edge[edge < windows]] = True
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, windows))
        row = np.searchsorted(self.ends, starts, side="right")
        real = starts + length <= self.ends[row]
        starts, counts, row = starts[real], counts[real], row[real]
        pieces = -(-counts // MOST_WINDOWS)
        which = np.repeat(np.arange(len(starts)), pieces)
        offset = MOST_WINDOWS * (np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        self.starts, self.rows = starts[which] + offset, row[which]
        self.counts = np.minimum(counts[which] - offset, MOST_WINDOWS)
        self.names = names[self.starts]

        # Distinct names, by the task that compares them; a name is known there by its upper half.
        self.distinct, self.which = np.unique(self.names, return_inverse=True)
        self.task = (self.distinct % np.uint64(tasks)).astype(np.int64)
        first = np.full(len(self.distinct), len(order))
        last = np.full(len(self.distinct), -1)
        np.minimum.at(first, self.which, self.rows)
        np.maximum.at(last, self.which, self.rows)
        self.shared = first != last
        self.by_task = np.argsort(self.task, kind="stable")

    def _names(self) -> np.ndarray:
        """The smallest anchor hash of the window at each byte."""
        span = self.length - ANCHOR + 1
        count = len(self.raw) - self.length + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        word = np.ndarray((len(self.raw) - 7,), "<u8", self.raw, strides=(1,))
        anchors = len(self.raw) - ANCHOR + 1
        least = np.zeros(anchors, np.uint64)
        for k in range(0, ANCHOR, 8):
            least ^= word[k:k + anchors]
            least *= np.uint64(0x9E3779B97F4A7C15)
            least ^= least >> np.uint64(32)
        covered = 1
        while covered < span:
            step = min(covered, span - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        return least[:count]

    def names_by_task(self) -> list[tuple[int, np.ndarray]]:
        """Positions in ``distinct`` for each task that has any."""
        tasks, starts = np.unique(self.task[self.by_task], return_index=True)
        return list(zip(tasks.tolist(), np.split(self.by_task, starts[1:]), strict=True)) if len(tasks) else []

    def learn(self, answers: pa.Table) -> None:
        """Keep the segments whose names another document holds as well, those of crowded names by window."""
        told = {row["task"]: row["bits"] for row in answers.to_pylist() if row["kind"] == "names"}
        crowded = np.zeros(len(self.distinct), bool)
        for task, positions in self.names_by_task():
            if task in told:
                bits = np.unpackbits(np.frombuffer(told[task], np.uint8), count=2 * len(positions)).astype(bool)
                self.shared[positions] |= bits[:len(positions)]
                crowded[positions] = bits[len(positions):]
        kept = np.flatnonzero(self.shared[self.which])
        split = crowded[self.which[kept]]
        which = np.repeat(kept[split], self.counts[kept[split]])
        before = np.cumsum(self.counts[kept[split]]) - self.counts[kept[split]]
        self.window_starts = self.starts[which] + np.arange(len(which)) - np.repeat(before, self.counts[kept[split]])
        self.window_ids = self.ids[self.rows[which]]
        self.group, self.prints, self.least = by_print(self._prints(self.window_starts), self.window_ids)
        self.print_task = (self.prints[:, 0] % np.uint64(self.tasks)).astype(np.int64)
        kept = kept[~split]
        self.starts, self.rows, self.counts, self.names = self.starts[kept], self.rows[kept], self.counts[kept], self.names[kept]

    def _prints(self, starts: np.ndarray) -> np.ndarray:
        """Fingerprints of 128 bits of the windows at the given places."""
        prints = np.zeros((len(starts), 2), np.uint64)
        if len(starts):
            word = np.ndarray((len(self.raw) - 7,), "<u8", self.raw, strides=(1,))
            for k in (*range(0, self.length - 8, 8), self.length - 8):
                prints ^= word[starts + k][:, None]
                prints *= np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
                prints ^= prints >> np.array([32, 29], np.uint64)
        return prints

    def distinct_segments(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The kept segments by content: which distinct one each is, and the first segment and the text of these."""
        sizes = self.counts + self.length - 1
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts - ends + sizes, sizes)
        places += np.arange(len(places))
        text = np.frombuffer(self.raw, np.uint8)[places]
        bounds = np.append(0, ends).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(text)]).dictionary_encode()
        which = found.indices.to_numpy()
        first = np.empty(len(found.dictionary), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        return which, first, found.dictionary

    def for_comparison(self, number: int) -> pa.Table:
        """What each task gets from this chunk: its distinct segments, and the fingerprints of its windows."""
        _, first, contents = self.distinct_segments()
        own, windows = Dealt(self._owners(first)), Dealt(self.print_task)
        tasks = np.union1d(own.tasks, windows.tasks)
        at = first[own.order]
        names, ids = (self.names[at] >> np.uint64(32)).astype(np.uint32), self.ids[self.rows[at]].astype(np.int64)
        prints, print_ids = self.prints[windows.order], self.least[windows.order].astype(np.int64)
        begins, ends = own.bounds(tasks)
        parts, print_parts = [slice(*x) for x in zip(begins, ends, strict=True)], [slice(*x) for x in zip(*windows.bounds(tasks), strict=True)]
        return pa.table([
            pa.array([number] * len(tasks), pa.int64()), pa.array(tasks, pa.int64()),
            pa.array([names[x].tobytes() for x in parts], pa.binary()), pa.array([ids[x].tobytes() for x in parts], pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.append(begins, len(at)), pa.int32()), contents.take(pa.array(own.order))),
            pa.array([prints[x].tobytes() for x in print_parts], pa.binary()), pa.array([print_ids[x].tobytes() for x in print_parts], pa.binary())],
            schema=SEGMENTS)

    def _owners(self, segments: np.ndarray) -> np.ndarray:
        """The tasks that compare the given segments."""
        return (self.names[segments] % np.uint64(self.tasks)).astype(np.int64)

    def repeated(self, answers: pa.Table) -> np.ndarray:
        """Which bytes lie in a window that starts in a document with a smaller id."""
        which, first, _ = self.distinct_segments()
        own, windows = Dealt(self._owners(first)), Dealt(self.print_task)
        masks, earlier = np.zeros(len(first), np.uint64), np.zeros(len(self.prints), bool)
        for row in answers.to_pylist():
            if row["kind"] == "windows":
                masks[own.of(row["task"])] = np.frombuffer(row["bits"], np.uint64)
            elif row["kind"] == "prints":
                at = windows.of(row["task"])
                earlier[at] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=len(at)).astype(bool)
        edge = np.zeros(len(self.raw) + 1, np.int64)
        at = self.window_starts[earlier[self.group] | (self.least[self.group] < self.window_ids)]
        edge[at] += 1  # windows at one place belong to one segment, so places don't repeat
        edge[at + self.length] -= 1
        owner = self.ids[self.rows[first]][which]
        everywhere = owner < self.ids[self.rows]  # the same segment stands in an earlier document of this chunk
        mask = masks[which]
        for bit in range(int(self.counts.max(initial=0))):
            hit = (self.counts > bit) & (everywhere | ((mask >> np.uint64(bit)) & np.uint64(1) == 1))
            at = self.starts[hit] + bit
            edge[at] += 1
            edge[at + self.length] -= 1
        return np.cumsum(edge)[:-1] > 0


class Dealt:
    """Things dealt to tasks, in the order of the tasks."""

    def __init__(self, task: np.ndarray):
        self.order = np.argsort(task, kind="stable")
        self.task = task[self.order]
        self.tasks = np.unique(self.task)

    def bounds(self, tasks: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Where the things of each task begin and end in the order."""
        return np.searchsorted(self.task, tasks), np.searchsorted(self.task, tasks, side="right")

    def of(self, task: int) -> np.ndarray:
        return self.order[slice(*self.bounds(task))]


def by_print(prints: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group of equal fingerprints that each belongs to, and each group's fingerprint and smallest id."""
    if not len(ids):
        return np.zeros(0, np.int64), prints, ids
    order = np.lexsort(prints.T)
    ordered = prints[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return group, ordered[new], np.minimum.reduceat(ids[order], np.flatnonzero(new))


def earlier_windows(contents: list[bytes], ids: np.ndarray, length: int) -> np.ndarray:
    """For distinct segments, with the smallest id each: a bit for every window that also
    stands in a segment with a smaller id."""
    sizes = np.array([len(x) for x in contents])
    owner = np.repeat(np.arange(len(contents)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order, new = suffixes_by_prefix(b"".join(contents), length)
    whole = (place + length <= sizes[owner])[order]  # others reach into the next segment
    group, order = np.cumsum(new)[whole], order[whole]
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    own = ids[owner[order]]
    least = np.repeat(np.minimum.reduceat(own, starts), np.diff(np.append(starts, len(order))))
    found = order[least < own]
    bits = np.zeros((len(contents), MOST_WINDOWS), bool)
    bits[owner[found], place[found]] = True
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]


def _shared_names(table: pa.Table) -> pa.Table:
    """For the names of one task: which of each chunk's another chunk holds too, and which are crowded."""
    lists = [np.frombuffer(x, np.uint32) for x in table["names"].to_pylist()]
    _, codes, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    cuts = np.cumsum([len(x) for x in lists])[:-1]
    segments = np.bincount(codes, np.concatenate([np.frombuffer(x, np.uint8) for x in table["counts"].to_pylist()]))
    shared, crowded = np.split(counts[codes] > 1, cuts), np.split(segments[codes] > MOST_SEGMENTS, cuts)
    return pa.table({"chunk": table["chunk"], "task": table["task"], "kind": ["names"] * len(lists),
                     "bits": pa.array([np.packbits(np.concatenate(x)).tobytes() for x in zip(shared, crowded, strict=True)], pa.binary())})


def _compared_windows(table: pa.Table, length: int) -> pa.Table:
    """For the segments of one task: which windows stand in documents with smaller ids."""
    names = [np.frombuffer(x.as_py(), np.uint32) for x in table["names"]]
    ids = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["ids"]])
    found = table["contents"].combine_chunks().flatten().dictionary_encode()
    which, contents = found.indices.to_numpy(), found.dictionary
    name, least = np.zeros(len(contents), np.uint32), np.full(len(contents), np.iinfo(np.int64).max)
    name[which] = np.concatenate(names)
    np.minimum.at(least, which, ids)

    # Equal windows have equal names, so the segments of several names are compared at once.
    order = np.argsort(name, kind="stable")
    begins = np.flatnonzero(np.append(True, name[order][1:] != name[order][:-1])) if len(order) else order
    several = np.diff(np.append(begins, len(order))) > 1
    order = order[np.repeat(several, np.diff(np.append(begins, len(order))))]
    before = np.cumsum(pc.binary_length(contents).to_numpy()[order]) // TEXT_BYTES
    first = np.append(True, name[order][1:] != name[order][:-1])[:len(order)]
    batch = np.maximum.accumulate(np.where(first, before, 0))
    masks = np.zeros(len(contents), np.uint64)
    for part in np.split(order, np.flatnonzero(np.diff(batch)) + 1) if len(order) else []:
        masks[part] = earlier_windows(contents.take(pa.array(part)).to_pylist(), least[part], length)
    masks = np.where(least[which] < ids, np.uint64((1 << MOST_WINDOWS) - 1), masks[which])
    bits = [x.tobytes() for x in np.split(masks, np.cumsum([len(x) for x in names])[:-1])]
    prints = [np.frombuffer(x.as_py(), np.uint64).reshape(-1, 2) for x in table["prints"]]
    own = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["print_ids"]])
    group, _, least = by_print(np.concatenate(prints), own)
    earlier = np.split(least[group] < own, np.cumsum([len(x) for x in prints])[:-1])
    bits += [np.packbits(x).tobytes() for x in earlier]
    return pa.table({"chunk": [*table["chunk"].to_pylist()] * 2, "task": [*table["task"].to_pylist()] * 2,
                     "kind": ["windows"] * len(names) + ["prints"] * len(names), "bits": pa.array(bits, pa.binary())})


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, carry: tuple[str, ...] = (),
                   whole_characters: bool = False) -> DataFrame:
    """Remove repeated strings of ``length`` bytes from all documents but the first.

    With ``whole_characters``, a character of which a byte is removed goes entirely.
    Returns the key, the ``carry`` columns, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes) and ``kept`` (the remaining bytes).
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks, tasks = math.ceil(size / CHUNK_BYTES) or 1, math.ceil(size / NAMES_BYTES) or 1
    carried = F.struct(F.lit(None).cast("int").alias("_"), *carry).alias("carried")
    dealt = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).cast("binary").alias("bytes"), carried,
                             F.pmod(F.xxhash64(F.col(key).cast("long"), F.lit(1)), F.lit(chunks)).alias("chunk"))
    by_chunk = dealt.groupBy("chunk")

    def send_names(table: pa.Table) -> pa.Table:
        chunk = Chunk(table, length, tasks)
        counts = np.minimum(np.bincount(chunk.which, minlength=len(chunk.distinct)), 255).astype(np.uint8)
        out = [(task, (chunk.distinct[at] >> np.uint64(32)).astype(np.uint32).tobytes(), counts[at].tobytes()) for task, at in chunk.names_by_task()]
        return pa.table({"chunk": pa.array([table["chunk"][0].as_py()] * len(out), pa.int64()),
                         "task": pa.array([t for t, _, _ in out], pa.int64()), "names": pa.array([n for _, n, _ in out], pa.binary()),
                         "counts": pa.array([c for _, _, c in out], pa.binary())})

    def send_segments(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return SEGMENTS.empty_table()
        chunk = Chunk(table, length, tasks)
        chunk.learn(answers)
        return chunk.for_comparison(table["chunk"][0].as_py())

    def apply(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, length, tasks)
        chunk.learn(answers)
        gone = chunk.repeated(answers)
        raw = np.frombuffer(chunk.raw, np.uint8)
        if whole_characters and len(raw):
            character = np.cumsum((raw & 0xC0) != 0x80)
            touched = np.zeros(character[-1] + 1, bool)
            touched[character[gone]] = True
            gone = touched[character]
        kept, removed, spans = [], [], []
        for end, count in zip(chunk.ends.tolist(), chunk.sizes.tolist(), strict=True):
            own = gone[end - count:end]
            n = int(own.sum())
            kept.append(chunk.raw[end - count:end] if n == 0 else raw[end - count:end][~own].tobytes())
            removed.append(n)
            spans.append(int(own[:1].sum()) + int((own[1:] & ~own[:-1]).sum()))
        carried = table["carried"].take(pa.array(chunk.order, pa.int64()))
        carried = carried.cast(pa.struct([(part.name, part.type) for part in carried.type]))  # any column may be null
        return pa.table({"id": pa.array(chunk.ids, pa.int64()), "carried": carried,
                         "n_bytes": pa.array(chunk.sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    answer = "chunk long, task long, kind string, bits binary"
    names = by_chunk.applyInArrow(send_names, "chunk long, task long, names binary, counts binary").groupBy("task").applyInArrow(_shared_names, answer)
    compared = (by_chunk.cogroup(names.groupBy("chunk")).applyInArrow(send_segments, "chunk long, task long, names binary, ids binary, contents array<binary>, prints binary, print_ids binary")
                .groupBy("task").applyInArrow(lambda t: _compared_windows(t, length), answer))
    carried_type = dealt.schema["carried"].dataType.simpleString()
    out = by_chunk.cogroup(names.unionByName(compared).groupBy("chunk")).applyInArrow(
        apply, f"id long, carried {carried_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.nullif("id", F.lit(NO_ID)).alias(key), *(F.col(f"carried.{name}") for name in carry), "n_bytes", "n_removed", "n_spans", "kept")
