"""Removing passages that an earlier document already holds, by prefix-partitioned suffix trees.

A passage counts as repeated if LENGTH consecutive words of it also stand in a
document with a smaller id.  In a suffix tree over all documents, such
sequences are internal nodes at that depth with suffixes of several documents.
The tree would not fit any memory, so suffixes are split by a prefix, and each
group's subtree is built on its own.

The prefix of a suffix is not taken where it starts but at its anchor: of the
short word sequences within its first LENGTH words, the one with the smallest
hash.  Equal suffixes have equal anchors, and neighbouring suffixes mostly share
one, so they travel as one stretch of text.  Where an anchor is too common for
one group, longer sequences take its place, step by step up to all LENGTH words.
Below such a full prefix no tree is left to build, only the first document
matters: for those that are still too common, it is looked up once for all.

Copies within one batch of documents are settled there, so that a passage held
by a large part of all documents reaches its group once for each batch.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.batches import map_batches, small_batches

LENGTH = 13
# Words that an anchor may have, from the usual number to all.
WIDTHS = (3, 6, 9, LENGTH)
# Text read at a time, and the text that one group of suffixes should hold.
BATCH_BYTES = 6 << 20
GROUP_BYTES = 12 << 20
WORDS_AT_A_TIME = 1 << 16
# An anchor with more text than this gets longer prefixes.
COMMON_BYTES = GROUP_BYTES // 4
# Text that one counted stretch stands for.
COUNTED_BYTES = 1 << 16
# Bound for the number of common anchors of one width, and so for what tasks are told about them.
MOST_COMMON = 1 << 20

ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of an odd number and of its inverse, modulo 2**64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", ODD), ("down", ODD_INVERSE)):
                values = np.full(n + n // 2, base, np.uint64)
                values[0] = 1
                setattr(self, name, np.multiply.accumulate(values))
        return self.up[:n], self.down[:n]


powers = Powers()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of a sequence, the same wherever the span stands."""
    up, down = powers.of(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word in a text of bytes."""
    edge = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[data], [True]]).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    hashes = np.empty(len(starts), np.uint64)
    # A run of words at a time: each byte takes eight while it is hashed.
    for i in range(0, len(starts), WORDS_AT_A_TIME):
        run = slice(i, i + WORDS_AT_A_TIME)
        first, last = starts[i], ends[run][-1]
        hashes[run] = span_hashes(data[first:last].astype(np.uint64), starts[run] - first, ends[run] - first)
    return starts, ends, hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each suffix of a sequence of words, the smallest hash of ``width`` words among its first LENGTH."""
    if len(hashes) < LENGTH:
        return hashes[:0]
    at = np.arange(len(hashes) - width + 1)
    return sliding_minimum(span_hashes(hashes, at, at + width), LENGTH - width + 1)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in ``known``, which is sorted."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def prefixes(hashes: np.ndarray, common: list[np.ndarray]) -> np.ndarray:
    """The hash of each suffix's prefix: its shortest anchor that is not in ``common``, which has a list for each width."""
    keys = anchors(hashes, WIDTHS[0])
    for width, often in zip(WIDTHS[1:], common):
        crowded = among(keys, often)
        if crowded.any():
            keys = np.where(crowded, anchors(hashes, width), keys)
    return keys


def runs(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place, and one past the last, of each run of wanted places with one key."""
    change = keys[1:] != keys[:-1]
    first, last = wanted.copy(), wanted.copy()
    first[1:] &= change | ~wanted[:-1]
    last[:-1] &= change | ~wanted[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class Batch:
    """The words of several documents in one sequence."""

    def __init__(self, ids: np.ndarray, texts: list[str]) -> None:
        encoded = [t.encode("utf-8") for t in texts]
        self.ids, self.data = ids, b"\n".join(encoded)
        begins = np.cumsum([0] + [len(t) + 1 for t in encoded[:-1]])
        self.starts, self.ends, self.hashes = words_of(np.frombuffer(self.data, np.uint8))
        self.document = np.searchsorted(begins, self.starts, side="right") - 1
        self.first_word = np.searchsorted(self.starts, begins)
        # Suffixes that have LENGTH words before their document ends.
        self.whole = self.document[:max(0, len(self.hashes) - LENGTH + 1)] == self.document[LENGTH - 1:]


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    """Documents with an id and a text, in batches of about BATCH_BYTES."""
    waiting, size = [], 0
    for frame in small_batches(batches, BATCH_BYTES):
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            waiting.append((doc_id, text))
            size += len(text)
            if size >= BATCH_BYTES:
                yield Batch(np.array([w[0] for w in waiting], np.int64), [w[1] for w in waiting])
                waiting, size = [], 0
    if waiting:
        yield Batch(np.array([w[0] for w in waiting], np.int64), [w[1] for w in waiting])


def lot(task: int, number: int) -> np.uint64:
    """A number for one batch of a task, the same whenever the task runs."""
    return np.uint64(zlib.crc32(struct.pack("<qq", task, number)))


def common_anchors(docs: DataFrame) -> tuple[int, list[np.ndarray]]:
    """Bytes of all stretches in ``docs``, and for each width the anchors that hold too many of them.

    Every batch is counted.  A stretch is reported with a chance that goes with
    its length and stands for COUNTED_BYTES then, so sums are right on average
    and what is reported stays small.  Results don't depend on it, only how
    suffixes are spread.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(text_batches(batches)):
            for level, width in enumerate(WIDTHS):
                keys = anchors(batch.hashes, width)
                starts, ends = runs(keys, batch.whole)
                ends = ends + LENGTH - 1  # from suffixes to words
                size = batch.ends[ends - 1] - batch.starts[starts]
                content = span_hashes(batch.hashes, starts, ends)
                chance = mixed(content ^ (lot(task, number) << np.uint64(32))) / 2.0 ** 64
                drawn = np.flatnonzero(chance * COUNTED_BYTES < size)
                # Equal stretches of a batch travel once.
                drawn = drawn[np.unique(content[drawn], return_index=True)[1]]
                yield pa.RecordBatch.from_pydict({
                    "level": pa.array(np.full(len(drawn), level), pa.int32()),
                    "anchor": pa.array(keys[starts[drawn]].view(np.int64), pa.int64()),
                    "size": pa.array(np.maximum(size[drawn], COUNTED_BYTES), pa.int64())})

    found = docs.mapInArrow(count, "level int, anchor bigint, size bigint").groupBy("level", "anchor").agg(F.sum("size").alias("size")).persist()
    total = found.where("level = 0").agg(F.sum("size")).first()[0] or 0
    often = found.where(F.col("size") >= max(COMMON_BYTES, total // MOST_COMMON)).select("level", "anchor").toPandas()
    found.unpersist()
    return total, [np.sort(often["anchor"][often["level"] == level].to_numpy(np.int64).view(np.uint64)) for level in range(len(WIDTHS))]


def first_documents(docs: DataFrame, common: np.ndarray) -> pd.DataFrame:
    """The smallest doc_id that holds each of the ``common`` sequences of LENGTH words.

    Columns are prefix, check (a second hash of the same words) and doc_id, in
    the order of prefixes; there are no more rows than common sequences.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            keys = anchors(batch.hashes, LENGTH)
            at = np.flatnonzero(batch.whole & among(keys, common))
            rows = pd.DataFrame({"prefix": keys[at].view(np.int64), "check": second_hashes(batch.hashes, at).view(np.int64),
                                 "doc_id": batch.ids[batch.document[at]]})
            yield pa.RecordBatch.from_pandas(rows.groupby(["prefix", "check"], as_index=False).min(), preserve_index=False)

    if not len(common):
        return pd.DataFrame({"prefix": np.zeros(0, np.uint64), "check": np.zeros(0, np.uint64), "doc_id": np.zeros(0, np.int64)})
    found = docs.mapInArrow(run, "prefix bigint, check bigint, doc_id bigint").groupBy("prefix", "check").agg(F.min("doc_id").alias("doc_id")).toPandas()
    prefix, check = (found[c].to_numpy(np.int64).view(np.uint64) for c in ("prefix", "check"))
    return found.assign(prefix=prefix, check=check).sort_values(["prefix", "check"])


def second_hashes(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Another hash of the LENGTH words from each place on."""
    return span_hashes(mixed(hashes), at, at + LENGTH)


def packed(*arrays: np.ndarray, text: bytes = b"") -> bytes:
    """Arrays of one length, then a text, compressed."""
    n = len(arrays[0])
    return zstandard.ZstdCompressor(level=6).compress(b"".join([struct.pack("<q", n), *[a.tobytes() for a in arrays], text]))


def unpacked(content: bytes, kinds: list[str]) -> tuple[list[np.ndarray], bytes]:
    data = zstandard.ZstdDecompressor().decompress(content)
    (n,), place, arrays = struct.unpack_from("<q", data), 8, []
    for kind in kinds:
        arrays.append(np.frombuffer(data, kind, n, place))
        place += arrays[-1].nbytes
    return arrays, data[place:]


STRETCH = ["<i8", "<i4", "<i4", "<u4"]  # document, its word where the stretch starts, number of words, anchor
SPAN = ["<i8", "<i4", "<i4"]  # document, first word, one past the last


def split_suffixes(docs: DataFrame, groups: int, common: list[np.ndarray], firsts: pd.DataFrame) -> DataFrame:
    """Rows (part, suffixes, settled): stretches of text for each group, and spans that need no group.

    ``common`` and ``firsts`` come from ``common_anchors`` and ``first_documents``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((common, *[firsts[c].to_numpy() for c in ("prefix", "check", "doc_id")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, prefix, check, first = shared.value
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(text_batches(batches)):
            keys, open_ones, known = prefixes(batch.hashes, common), batch.whole, []
            at = np.flatnonzero(open_ones & among(keys, prefix))
            if len(at):
                row = np.searchsorted(prefix, keys[at])
                same = check[row] == second_hashes(batch.hashes, at)
                at, row = at[same], row[same]
                later = np.zeros(len(keys), bool)
                later[at] = batch.ids[batch.document[at]] > first[row]
                open_ones = open_ones.copy()
                open_ones[at] = False
                starts, ends = runs(np.zeros(len(keys)), later)
                document = batch.document[starts]
                known = [(batch.ids[document], starts - batch.first_word[document], ends + LENGTH - 1 - batch.first_word[document])]
            starts, ends = runs(keys, open_ones)
            keys = keys[starts]
            ends = ends + LENGTH - 1  # from suffixes to words
            document = batch.document[starts]
            # Of equal stretches, the first document's stay; the others repeat it for sure.
            content = span_hashes(batch.hashes, starts, ends) + (ends - starts).astype(np.uint64)
            _, same = np.unique(content, return_inverse=True)
            least = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, same, batch.ids[document])
            own = batch.ids[document] == least[same]
            place = (starts - batch.first_word[document]).astype(np.int32)
            size = (ends - starts).astype(np.int32)
            rest = ~own
            known.append((batch.ids[document[rest]], place[rest], place[rest] + size[rest]))
            spans = [np.concatenate(c).astype(kind) for c, kind in zip(zip(*known), SPAN)]
            settled = packed(*spans) if len(spans[0]) else None

            part = (keys % np.uint64(groups)).astype(np.int64)
            order = np.flatnonzero(own)
            order = order[np.argsort(part[order], kind="stable")]
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            short = (keys >> np.uint64(32)).astype(np.uint32)
            # Settled spans need no group, so they are spread over all, whichever task they come from.
            rows = [(int(lot(task, number)) % groups, None, settled)] if settled else []
            for rows_of in np.split(order, cuts) if len(order) else []:
                a, b = batch.starts[starts[rows_of]].tolist(), batch.ends[ends[rows_of] - 1].tolist()
                text = b"\n".join([batch.data[i:j] for i, j in zip(a, b)])
                rows.append((int(part[rows_of[0]]), packed(batch.ids[document[rows_of]], place[rows_of], size[rows_of], short[rows_of], text=text), None))
            for i in range(0, len(rows), 64):
                some = list(zip(*rows[i:i + 64]))
                yield pa.RecordBatch.from_arrays([pa.array(some[0], pa.int32()), pa.array(some[1], pa.binary()), pa.array(some[2], pa.binary())],
                                                 names=["part", "suffixes", "settled"])

    return docs.mapInArrow(run, "part int, suffixes binary, settled binary")


def deep_nodes(words: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The internal nodes at depth LENGTH of a group's suffix tree: suffixes, and the node of each.

    ``room`` is the number of words from each position to the end of its
    stretch.  The tree grows downwards: a node at twice the depth, or at
    LENGTH, is a pair of nodes, and only suffixes below internal nodes, those
    that others share, are followed further.
    """
    def shared(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        nodes = np.full(len(words), -1, np.int64)
        nodes[positions] = np.where(counts[inverse] > 1, inverse, -1)
        return nodes

    node, depth = shared(words, np.arange(len(words))), 1
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        fits = np.flatnonzero((room >= depth + step) & (node >= 0))
        fits = fits[node[fits + step] >= 0]
        node, depth = shared(node[fits] * len(words) + node[fits + step], fits), depth + step
    suffixes = np.flatnonzero(node >= 0)
    return suffixes, node[suffixes]


def repeated_in_group(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (document, first word, one past the last) of a group that an earlier document holds too."""
    documents, places, sizes, texts = [], [], [], []
    parts = [unpacked(r, STRETCH) for r in rows]
    anchors = np.concatenate([p[0][3] for p in parts])
    # A prefix that occurs once has no internal node below it.
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    shared, at = counts[inverse] > 1, 0
    for (document, place, size, _), text in parts:
        keep = shared[at:at + len(document)]
        at += len(document)
        if keep.any():
            documents.append(document[keep])
            places.append(place[keep])
            sizes.append(size[keep])
            data = np.frombuffer(text, np.uint8)
            hashes = words_of(data)[2]
            texts.append(hashes[np.repeat(keep, size)])
    if not documents:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    document, place, size, words = map(np.concatenate, (documents, places, sizes, texts))
    begins = np.cumsum(size) - size
    offset = np.arange(len(words)) - np.repeat(begins, size)
    suffix, node = deep_nodes(words, np.repeat(size, size) - offset)
    stretch = np.repeat(np.arange(len(size)), size)[suffix]
    least = np.full(node.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, node, document[stretch])
    later = document[stretch] > least[node]
    suffix, stretch = suffix[later], stretch[later]
    # Neighbouring suffixes of one stretch make one span.
    new = np.flatnonzero(np.concatenate([[True], (np.diff(suffix) != 1) | (np.diff(stretch) != 0)])) if len(suffix) else suffix
    last = np.concatenate([new[1:] - 1, [len(suffix) - 1]]) if len(suffix) else suffix
    first = place[stretch[new]] + offset[suffix[new]]
    return document[stretch[new]], first, first + (suffix[last] - suffix[new]) + LENGTH


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, first_word and end_word of passages in ``docs`` (doc_id, text) that an earlier document holds."""
    total, common = common_anchors(docs)
    groups = max(8, total // GROUP_BYTES)
    split = split_suffixes(docs, groups, common, first_documents(docs, common[-1]))

    def search(table):
        spans = [unpacked(r, SPAN)[0] for r in table["settled"].to_pylist() if r]
        rows = [r for r in table["suffixes"].to_pylist() if r]
        if rows:
            spans.append(list(repeated_in_group(rows)))
        columns = [np.concatenate(c) for c in zip(*spans)]
        return pa.Table.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
                                    names=["doc_id", "first_word", "end_word"])

    return split.groupBy("part").applyInArrow(search, "doc_id bigint, first_word int, end_word int")


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and text, the words kept, joined by a space.

    Words are runs of characters other than ASCII white space.  Null and empty
    texts have no words.  Rows without a doc_id come before or after no other,
    so they keep all words.  Rows that repeat a doc_id are versions of one
    document and lose the same places.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    spans = (repeated_spans(texts.where("doc_id is not null and text is not null"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans")))

    def press():
        compress = zstandard.ZstdCompressor(level=1).compress
        return lambda frame: pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"),
                                           "pressed": [compress((t or "").encode("utf-8")) for t in frame["text"]]})

    def cut():
        open_up = zstandard.ZstdDecompressor().decompress

        def remove(frame: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for pressed, first, end in zip(frame["pressed"], frame["first"], frame["end"]):
                words = open_up(pressed).split()
                kept = words
                if first is not None and len(first):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, np.minimum(first, len(words)), 1)
                    np.add.at(change, np.minimum(end, len(words)), -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")))
            found = pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])
            return found.assign(doc_id=frame["doc_id"].astype("Int64").to_numpy())
        return remove

    joined = map_batches(texts, press, "doc_id bigint, pressed binary").join(spans, "doc_id", "left").select(
        "doc_id", "pressed", F.col("spans.first_word").alias("first"), F.col("spans.end_word").alias("end"))
    return map_batches(joined, cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")
