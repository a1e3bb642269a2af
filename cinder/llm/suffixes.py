"""Remove passages that occur more than once, by sorted suffixes.

A passage is a string of a fixed number of bytes.  Its anchor is the place inside
it where a short string has the smallest hash, so equal passages have equal
anchors, and neighbouring passages of a text mostly share one.  Only suffixes
that start at anchors are sorted, each with the bytes before it that belong to
its passages.

Anchors whose short string occurs once are done, and so are those whose passages
are all the same as elsewhere.  The suffixes of the others are range-partitioned
by sampled splitters and sorted in their partition by multikey quicksort, once
forwards and once backwards from the anchor.  A passage is repeated if another
suffix has both its ranks.  Very many suffixes that start alike are spread over several
partitions; passages that may go on beyond the first or last suffix of a partition
are then also compared across partitions, by digest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.hashing import SpanHashes, mix, text_blocks
from cinder.llm.storage import in_small_batches, stored, with_counted
from cinder.session import read_table

#: Bytes of suffixes in a partition, and windows of a long text that are handled at once.
PARTITION_BYTES, PIECE = 16 << 20, 1 << 20
#: What identifies a text: its id may be null or repeated.
ROW = "row struct<doc_id:long,text_hash:long>"
ANCHORS = f"{ROW}, key long, passages long, lo long, anchor long, hi long"
Batches = Iterator[pa.RecordBatch]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: len(values) - width + 1], left[width - 1: len(values)])


def _gram(length: int) -> int:
    return max(1, length // 6)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages with one anchor.

    Gives the first and last start of each run, its anchor, the hash of the short
    string there, and that of all the run's passages."""
    gram = _gram(length)
    hashes = SpanHashes(data)
    starts = np.arange(len(data) - gram + 1)
    grams = hashes(starts, starts + gram)
    ranked = grams >> np.uint64(32) << np.uint64(32) | starts.astype(np.uint64)
    anchor = (sliding_least(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.diff(offsets) >= length
    change = np.zeros(len(anchor) + 1, np.int64)
    np.add.at(change, offsets[:-1][whole], 1)
    np.add.at(change, offsets[1:][whole] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(change)[:-1])
    edge = np.flatnonzero((np.diff(anchor[at]) != 0) | (np.diff(at) != 1))
    lo, hi = at[np.concatenate(([0], edge + 1))], at[np.concatenate((edge, [len(at) - 1]))]
    anchor = anchor[lo]
    shape = ((anchor - lo) * 2 * length + hi - lo).astype(np.uint64)
    return lo, hi, anchor, grams[anchor], mix(hashes(lo, hi + length) ^ mix(shape))


def _anchors(length: int, most: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                for base in range(0, len(data), most):
                    piece = data[base: base + most + length - 1]
                    edges = np.clip(offsets - base, 0, len(piece))
                    if not (np.diff(edges) >= length).any():
                        continue
                    lo, hi, anchor, key, passages = _runs(piece, edges, length)
                    text = np.searchsorted(edges, lo, "right") - 1
                    shift = base - offsets[text]
                    yield pa.RecordBatch.from_arrays(
                        [batch["row"].take(pa.array(first + text)), pa.array(key.view(np.int64)), pa.array(passages.view(np.int64)),
                         pa.array(lo + shift), pa.array(anchor + shift), pa.array(hi + shift)],
                        names=["row", "key", "passages", "lo", "anchor", "hi"])
    return run


def _cut_texts(length: int) -> Callable[[Batches], Batches]:
    """The bytes of each run, before its anchor (backwards) and from there on."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            found, owner = [], []
            for n, (text, runs) in enumerate(zip(batch["text"], batch["runs"].to_pylist())):
                data = text.as_buffer().to_pybytes()
                owner += [n] * len(runs)
                found += [(r["key"], r["crowded"], r["lo"], r["anchor"], data[r["lo"]: r["anchor"]][::-1], data[r["anchor"]: r["hi"] + length])
                          for r in runs]
            columns = [*zip(*found)] or [()] * 6
            types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(owner, pa.int64())), *map(pa.array, columns, types)],
                                             names=["row", "key", "crowded", "lo", "anchor", "before", "suffix"])
    return run


def as_matrix(strings: pa.Array, width: int) -> np.ndarray:
    """Bytes of strings in rows of equal width, filled up with zeros."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset: strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    size, matrix = np.diff(offsets), np.zeros((len(strings), -(-max(width, 1) // 8) * 8), np.uint8)
    matrix[np.repeat(np.arange(len(size)), size), np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], size)] = data
    return matrix


def multikey_sort(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows, and how many bytes each has in common with the one before it.

    Eight bytes at a time are a character.  Rows that are equal so far are sorted
    by the next character; the others are left alone."""
    characters = matrix.view(">u8").astype(np.uint64)
    rows = len(matrix)
    order, common, open_rows = np.arange(rows), np.full(rows, matrix.shape[1]), np.arange(rows)
    common[:1] = 0
    for place in range(characters.shape[1]):
        group = np.cumsum(common < matrix.shape[1])
        many = np.bincount(group, minlength=1)[group[open_rows]] > 1
        open_rows = open_rows[many]
        if not len(open_rows):
            break
        value, group = characters[order[open_rows], place], group[open_rows]
        at = np.lexsort((value, group))
        order[open_rows], value = order[open_rows[at]], value[at]
        differ = np.flatnonzero((group[1:] == group[:-1]) & (value[1:] != value[:-1]))
        apart = value[differ] ^ value[differ + 1]
        equal_bytes = sum((apart < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8))
        common[open_rows[differ + 1]] = 8 * place + equal_bytes
    return order, common


def _window_digests(before: np.ndarray, suffix: np.ndarray, row: np.ndarray, back: np.ndarray, length: int) -> np.ndarray:
    """Hash of the passage that starts ``back`` bytes before the anchor of each row."""
    weights = np.random.default_rng(13).integers(1, 1 << 63, before.shape[1] + suffix.shape[1], dtype=np.uint64)
    found = np.zeros(len(row), np.uint64)
    order = np.argsort(row, kind="stable")
    edges = np.searchsorted(row[order], np.arange(0, len(suffix) + 2048, 2048))
    for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if a < b:
            rows, at = slice(part * 2048, (part + 1) * 2048), order[a:b]
            for matrix, weight, size in ((before, weights[: before.shape[1]], back[at]),
                                         (suffix, weights[before.shape[1]:], length - back[at])):
                sums = np.zeros((len(matrix[rows]), matrix.shape[1] + 1), np.uint64)
                np.cumsum((matrix[rows].astype(np.uint64) + np.uint64(1)) * weight, axis=1, out=sums[:, 1:])
                found[at] += sums[row[at] - part * 2048, size]
    return mix(found)


def _repeated_in_partition(length: int) -> Callable[[Batches], Batches]:
    """Starts (lo to hi) of repeated passages, and one example of each different
    passage that may also be in another partition, with a digest."""
    def run(batches: Batches) -> Batches:
        table = pa.Table.from_batches([*batches] or [pa.RecordBatch.from_pylist([], _texts_schema())]).combine_chunks()
        if not len(table):
            return
        column = lambda name: table[name].combine_chunks() if isinstance(table[name], pa.ChunkedArray) else table[name]
        lo, anchor = np.asarray(column("lo")), np.asarray(column("anchor"))
        before, suffix = as_matrix(column("before"), length), as_matrix(column("suffix"), length)
        size = np.asarray(pa.compute.binary_length(column("suffix"))).astype(np.int64)
        crowded = np.asarray(column("crowded").cast(pa.uint8())).astype(bool)
        least, most = length - size, anchor - lo  # how far passages start before the anchor
        order, common = multikey_sort(suffix)
        back_order, back_common = multikey_sort(before)
        place, back_place = np.argsort(order), np.argsort(back_order)
        # Bytes in common with the first or the last suffix of the partition.
        after_first = np.minimum.accumulate(np.concatenate(([length], common[1:])))
        before_last = np.minimum.accumulate(np.concatenate((common[1:], [length]))[::-1])[::-1]
        outer = np.maximum(after_first, before_last)[place]
        repeated, examples = [], []
        for back in range(length - _gram(length) + 1):
            rows = np.flatnonzero((least <= back) & (back <= most))
            rank = np.cumsum(common < length - back)[place[rows]] * (len(lo) + 1) + np.cumsum(back_common < back)[back_place[rows]]
            at = np.argsort(rank, kind="stable")
            rows, rank = rows[at], rank[at]
            new = np.concatenate(([True], rank[1:] != rank[:-1]))[: len(rows)]
            twice = ~new
            twice[:-1] |= ~new[1:]
            repeated.append((rows[twice], back))
            examples.append((rows[new & crowded[rows] & (outer[rows] >= length - back)], back))
        row, back = (np.concatenate(x) for x in zip(*((r, np.full(len(r), b)) for r, b in repeated)))
        at = np.lexsort((-back, row))
        row, start = row[at], (anchor[row] - back)[at]
        edge = np.flatnonzero((np.diff(row) != 0) | (np.diff(start) != 1))
        if len(row):
            first, last = np.concatenate(([0], edge + 1)), np.concatenate((edge, [len(row) - 1]))
            yield _found(column("row"), row[first], start[first], start[last])
        row, back = (np.concatenate(x) for x in zip(*((r, np.full(len(r), b)) for r, b in examples)))
        digest = _window_digests(before, suffix, row, back, length)
        for at in range(0, len(row), 100_000):
            part = slice(at, at + 100_000)
            start = anchor[row[part]] - back[part]
            yield _found(column("row"), row[part], start, start, np.asarray(column("key"))[row[part]], digest[part].view(np.int64))
    return run


def _texts_schema() -> pa.Schema:
    row = pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())])
    return pa.schema([("row", row), ("key", pa.int64()), ("crowded", pa.bool_()), ("lo", pa.int64()), ("anchor", pa.int64()),
                      ("before", pa.binary()), ("suffix", pa.binary())])


def _found(owners: pa.Array, row: np.ndarray, lo: np.ndarray, hi: np.ndarray,
           key: np.ndarray | None = None, digest: np.ndarray | None = None) -> pa.RecordBatch:
    nothing = pa.nulls(len(row), pa.int64())
    return pa.RecordBatch.from_arrays(
        [owners.take(pa.array(row)), pa.array(lo), pa.array(hi), nothing if key is None else pa.array(key),
         nothing if digest is None else pa.array(digest)], names=["row", "lo", "hi", "key", "digest"])


def _without_passages(length: int) -> Callable[[Batches], Batches]:
    """Unite the repeated passages of each text to spans and take them out."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, starts in zip(batch["text"], batch["starts"].to_pylist()):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                united: list[dict[str, int]] = []
                for start in sorted(starts or [], key=lambda s: s["lo"]):
                    if united and start["lo"] <= united[-1]["end"]:
                        united[-1]["end"] = max(united[-1]["end"], start["hi"] + length)
                    else:
                        united.append({"start": start["lo"], "end": start["hi"] + length})
                edges = [0, *(e for s in united for e in (s["start"], s["end"])), len(data)]
                sizes.append(len(data))
                spans.append(united)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])
    return run


def repeated_passages(rows: DataFrame, length: int) -> DataFrame:
    """Starts (row, lo to hi) of passages that also start elsewhere, from texts (row, text)."""
    anchors = stored(in_small_batches(rows).mapInArrow(_anchors(length, PIECE), ANCHORS), "anchors")
    keys = anchors.groupBy("key").agg(F.count("*").alias("n"), (F.min("passages") < F.max("passages")).alias("mixed"))
    shared = stored(with_counted(anchors, keys.where("n > 1"), ["key"], anchors.count()).drop("n"), "shared_anchors")
    kinds = stored(shared.groupBy("key", "passages").agg(
        F.count("*").alias("n"), F.first("mixed").alias("mixed"), F.min(F.struct("row", "lo", "anchor", "hi")).alias("at")), "anchor_kinds")
    same = with_counted(shared.drop("mixed"), kinds.where("n > 1").select("key", "passages", "n"), ["key", "passages"], shared.count())

    mixed = kinds.where("mixed").select("key", "at")
    crowded = (mixed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > PARTITION_BYTES // (8 * length))
               .select("key", F.lit(True).alias("crowded")))
    wanted = mixed.join(crowded, "key", "left").withColumn("crowded", F.col("crowded").isNotNull())
    wanted = wanted.select("at.row", F.struct("key", "crowded", "at.lo", "at.anchor", "at.hi").alias("run"))
    wanted = stored(wanted.groupBy("row").agg(F.collect_list("run").alias("runs")), "wanted_suffixes")
    texts = rows.join(wanted.hint("merge"), "row").select("row", "text", "runs")
    schema = f"{ROW}, key long, crowded boolean, lo long, anchor long, before binary, suffix binary"
    suffixes = stored(texts.mapInArrow(_cut_texts(length), schema), "suffixes")
    parts = math.ceil(suffixes.count() * 2 * length / PARTITION_BYTES) or 1
    # Suffixes that start alike stay together, unless there are too many.
    start = F.substring("suffix", 1, _gram(length))
    ranges = [start, *(F.when(F.col("crowded"), F.col(c)) for c in ("suffix", "before", "row", "lo"))]
    found = stored(suffixes.repartitionByRange(parts, *ranges).mapInArrow(
        _repeated_in_partition(length), f"{ROW}, lo long, hi long, key long, digest long"), "sorted_suffixes")
    # At most one example of a passage comes from each partition.
    across = (found.where("digest IS NOT NULL").groupBy("key", "digest").agg(F.collect_list(F.struct("row", "lo", "hi")).alias("at"))
              .where(F.size("at") > 1).select(F.explode("at").alias("at")).select("at.*"))
    return same.select("row", "lo", "hi").union(found.where("digest IS NULL").select("row", "lo", "hi")).union(across)


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Take out of every text all bytes of passages that start more than once.

    ``docs`` needs doc_id and text; other columns are ignored.  A passage is a
    string of ``length`` bytes of UTF-8 within one text; it is repeated if it also
    starts anywhere else, in the same text or another.  Returns a row per input
    row: doc_id, n_bytes, spans (start and end of each removed stretch, in bytes)
    and kept (the other bytes, which may cut a character).  Null texts are empty;
    repeated rows repeat all their passages.
    """
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(F.struct(doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash")).alias("row"), "text")
    starts = repeated_passages(rows, length).groupBy("row").agg(F.collect_list(F.struct("lo", "hi")).alias("starts"))
    joined = rows.join(stored(starts, "repeated_starts").hint("merge"), "row", "left").select("row.doc_id", "text", "starts")
    return joined.mapInArrow(_without_passages(length), "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the table ``documents`` without its repeated passages."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
