"""Removing long passages that repeat across a corpus, by a graph of repeated word runs."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.bit_filter import is_set, slot_filter, slots
from pricetrail.llm.storage import settle
from pricetrail.llm.words import Words, find_words, mix, passages, signed, windows
from pricetrail.session import ship_package

#: Bits of the filters that tell how anchors repeat: 32 MB each at every size of the corpus.
FILTER_BITS = 28
#: Bits that each anchor sets in a filter.
FILTER_MARKS = 4
#: Bytes of rows that Spark hands to Python at a time.
BATCH_BYTES = 1 << 23
#: Text whose windows are named at a time.
PART_BYTES = 1 << 19
_SECOND = np.uint64(0x9FB21C651E98DF25)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """`pick` (minimum or maximum) of each `width` values in a row, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _anchors(words: Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of each full window (0 for others), and where stretches start and end.

    A window's anchor is the least-named run of `span // 3` words in it, so equal
    windows have equal anchors. A stretch is a run of windows whose anchor lies at
    one place; no two windows of a stretch are equal.
    """
    k = span // 3 + 1
    runs = words.windows(k) | np.uint64(1)
    inside = span - k + 1
    if len(runs) < inside:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2
    least = _sliding(runs, inside, np.minimum)
    least = np.where(words.room()[: len(least)] >= span, least, np.uint64(0))
    moved = (least[1:] != least[:-1]) | (runs[: len(least) - 1] == least[:-1])
    start = np.flatnonzero(np.concatenate([[True], moved]))
    end = np.append(start[1:], len(least))
    full = least[start] != 0
    return least, start[full], end[full]


def _places(anchors: np.ndarray) -> list[np.ndarray]:
    """The slots of each anchor. Anchors are the least of many names, so they are spread anew first."""
    step = mix(anchors ^ _SECOND)
    return [slots(mix(anchors) + np.uint64(i) * step, FILTER_BITS) for i in range(FILTER_MARKS)]


def _in_filter(table: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whether each anchor belongs to a filter's set; true for a few others as well."""
    return np.logical_and.reduce([is_set(table, place) for place in _places(anchors)])


def _windows_of(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All windows of the given stretches, which are in order and apart."""
    lengths = end - start
    return np.repeat(start - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))


def _next_word(words: Words, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The name of the word at each `end` of a passage from `at` on, 0 where the text ends."""
    text_end = words.first[np.searchsorted(words.first, at, side="right")]
    return np.where(end == text_end, np.uint64(0), np.append(words.hash, np.uint64(0))[end])


def anchor_filters(texts: DataFrame, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Filters of anchors whose stretches all repeat as a whole, and of doubtful anchors.

    Where an anchor has one kind of stretch, in two places or more, every window
    there repeats and is followed by the same word. Only windows of anchors with
    several kinds must be compared one by one: mostly those at a passage's ends.

    A filter also holds a few anchors that were not put in. Those of a single place that
    the first filter holds are therefore doubtful too, so an anchor
    in the first filter alone is sure to repeat as a whole.
    """

    def stretches(batches):
        for batch in batches:
            for words in find_words(batch.column(0), slice_bytes=PART_BYTES):
                least, start, end = _anchors(words, span)
                name = passages(words.hash, start, end + span - 1) ^ mix(_next_word(words, start, end + span - 1))
                yield pa.RecordBatch.from_arrays([pa.array(signed(least[start])), pa.array(signed(name))], ["anchor", "name"])

    anchors = texts.mapInArrow(stretches, "anchor long, name long").groupBy("anchor")
    anchors = anchors.agg((F.count("*") > 1).alias("repeats"), (F.min("name") == F.max("name")).alias("alike"))
    anchors = settle(anchors, "passage_anchors")

    def places(batches, whole=None):
        for batch in batches:
            names = batch.column(0).to_numpy().view(np.uint64)
            if whole is not None:
                names = names[~batch.column(1).to_numpy(zero_copy_only=False) | _in_filter(whole.value, names)]
            for place in _places(names):
                yield pa.RecordBatch.from_arrays([pa.array(place)], ["slot"])

    whole = slot_filter(anchors.filter("repeats and alike").select("anchor").mapInArrow(places, "slot long"), FILTER_BITS)
    shared = texts.sparkSession.sparkContext.broadcast(whole)
    others = anchors.filter("not (repeats and alike)").select("anchor", "alike")
    return whole, slot_filter(others.mapInArrow(partial(places, whole=shared), "slot long"), FILTER_BITS)


def repeated_windows(docs: DataFrame, span: int, id_col: str, text_col: str, doubtful: Broadcast) -> DataFrame:
    """Windows of `span` words that start in two places or more: the id, `at` (word number) and `forks`.

    The windows are the edges of a de Bruijn graph whose nodes are runs of one word
    fewer. `forks` marks an edge that different words (or a text's end) follow.
    Only windows whose anchors are in the filter `doubtful` are looked at.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def edges(batches):
        for batch in batches:
            for words in find_words(batch.column(1), slice_bytes=PART_BYTES):
                least, start, end = _anchors(words, span)
                chosen = _in_filter(doubtful.value, least[start])
                at = _windows_of(start[chosen], end[chosen])
                text = np.searchsorted(words.first, at, side="right") - 1
                after = _next_word(words, at, at + span)
                name, second = (signed(windows(h, span)[at]) for h in (words.hash, mix(words.hash ^ _SECOND)))
                for i in range(0, len(at), 100_000):
                    part, own = at[i : i + 100_000], text[i : i + 100_000]
                    columns = [
                        name[i : i + 100_000],
                        second[i : i + 100_000],
                        (part - words.first[own]).astype(np.int32),
                        after[i : i + 100_000].astype(np.uint32).view(np.int32),
                    ]
                    ids = batch.column(0).take(pa.array(own + words.rows.start))
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "name", "second", "at", "after"])

    id_type = docs.schema[id_col].dataType.simpleString()
    found = rows.mapInArrow(edges, f"id {id_type}, name long, second long, at int, after int")
    repeated = (
        found.groupBy("name", "second")
        .agg(F.count("*").alias("places"), F.min("after").alias("low"), F.max("after").alias("high"))
        .filter("places > 1")
        .select("name", "second", (F.col("low") != F.col("high")).alias("forks"))
    )
    return found.join(repeated, ["name", "second"]).select("id", "at", "forks")


def remove_repeated_passages(docs: DataFrame, span: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out every word inside a window of `span` words that also starts anywhere else.

    Returns one row per input row: the id, `n_words`, `n_removed`, `kept` (the other
    words joined by one space) and `paths`, the source coordinates of what repeats
    as `start` and `end` (word numbers, end exclusive). A path is a longest run of
    repeated windows that no window with different followers interrupts: the same
    passage has the same paths wherever it stands.

    Windows are judged on the input, so all copies of a passage go. Texts with
    fewer than `span` words lose nothing; a null text counts as empty; an empty
    input gives an empty result. Rows that repeat an id are taken to repeat its
    text, and are copies of each other. Other columns are ignored.

    Stretches of windows are compared as a whole first, and single windows are
    shuffled only where stretches differ. The filters for this have a fixed size; on
    a much larger corpus they hold more anchors by chance, whose windows are
    compared too, and none is lost.
    """
    ship_package(docs.sparkSession)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    share = docs.sparkSession.sparkContext.broadcast
    whole, doubtful = map(share, anchor_filters(docs.select(text_col), span))
    marks = F.col("at") * 2 + F.col("forks").cast("int")
    found = repeated_windows(docs, span, id_col, text_col, doubtful).groupBy("id").agg(F.collect_set(marks).alias("marks"))
    id_type = docs.schema[id_col].dataType.simpleString()
    path = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def remove(batches):
        for batch in batches:
            marks = batch.column("marks").to_pylist() if batch.num_rows else []
            out = []
            for words in find_words(batch.column("text"), slice_bytes=PART_BYTES):
                least, start, end = _anchors(words, span)
                chosen = _in_filter(whole.value, least[start]) & ~_in_filter(doubtful.value, least[start])
                sure = _windows_of(start[chosen], end[chosen])
                sure_at = np.searchsorted(sure, words.first)
                for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    text = words.data[words.text_at[i] : words.text_at[i + 1]]
                    own = np.array(marks[words.rows.start + i] or [], np.int64)
                    own = np.sort(np.concatenate([own, (sure[sure_at[i] : sure_at[i + 1]] - a) * 2]))
                    at, forks = own >> 1, (own & 1).astype(bool)
                    gone = np.zeros(b - a + 1, np.int64)
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + span, -1)
                    gone = np.cumsum(gone)[:-1] > 0
                    parts = bytes(text).split()  # at the same bytes as find_words
                    kept = b" ".join([w for w, g in zip(parts, gone.tolist()) if not g] if gone.any() else parts).decode()
                    breaks = np.flatnonzero((np.diff(at) != 1) | forks[:-1]) if len(at) else at
                    starts, ends = np.append(at[:1], at[breaks + 1]), np.append(at[breaks], at[-1:]) + span
                    paths = [{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist())]
                    out.append((b - a, int(gone.sum()), kept, paths))
            columns = list(zip(*out)) or [[], [], [], []]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), path))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], ["id", "n_words", "n_removed", "kept", "paths"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined = rows.join(found.withColumnRenamed("id", "found_id"), F.col("id") == F.col("found_id"), "left")
    return (
        joined.select("id", "text", "marks")
        .mapInArrow(remove, f"id {id_type}, n_words long, n_removed long, kept string, paths array<struct<start:int,end:int>>")
        .withColumnRenamed("id", id_col)
    )
