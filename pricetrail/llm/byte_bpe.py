"""Byte-level BPE: texts to token ids and back, encoding each distinct word once."""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from pricetrail.llm.words import _Powers, mix, text_bytes, text_slices
from pricetrail.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Text whose words share one dictionary while they travel.
BLOCK_BYTES = 1 << 23
#: Text that is split into words at a time.
SPLIT_BYTES = 1 << 19
#: Words are dealt into so many groups (as a power of two) by their names' first bits.
GROUP_BITS = 12
#: Encoded words that a task remembers at a time.
REMEMBERED_WORDS = 1 << 20
#: Decoded texts that are handed back to Spark at a time.
DECODED_ROWS = 500
#: Bytes of rows that Spark hands to Python at a time: two blocks.
BATCH_BYTES = 2 * BLOCK_BYTES
_BETWEEN = b"\xff"  # stands between packed words: no byte of UTF-8 text
_END = -1  # follows each packed word's ids

_POWERS = _Powers(0x5851F42D4C957F2D)
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(1)
def _classes() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or something else."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8)
    table[_WHITE] = _SPACE
    return table


def split_words(chars: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    """Where the matches of PATTERN start in texts given as one array of code points.

    `text_at` holds where each text starts, and the end. Runs of letters, numbers
    or other signs are words; one plain space before them belongs to them. A run of
    white space gives up its last character unless the text ends there. A
    contraction such as `'re` is a word where an apostrophe begins one.
    """
    n = len(chars)
    kind = np.concatenate([[255], _classes()[chars], [255]])  # one place to the right
    before, here, after = kind[:-2].copy(), kind[1:-1], kind[2:].copy()
    opens = text_at[:-1][text_at[:-1] < n]
    before[opens] = 255
    after[text_at[1:][text_at[1:] > 0] - 1] = 255
    after_space = np.concatenate([[False], chars[:-1] == 0x20]) & (before != 255)
    last_white = (here == _SPACE) & (after != _SPACE) & (after != 255)
    starts = np.where(here == _SPACE, (before != _SPACE) | last_white, (before != here) & ~after_space)

    marks = np.flatnonzero(starts & (chars == 0x27) & (after == _LETTER))
    one = chars[marks + 1]
    short = np.isin(one, [ord(c) for c in "stmd"])
    pairs = marks[~short & (marks + 2 < n)]
    pairs = pairs[after[pairs + 1] == _LETTER]
    a, b = chars[pairs + 1], chars[pairs + 2]
    is_pair = ((a == ord("r")) & (b == ord("e"))) | ((a == ord("v")) & (b == ord("e"))) | ((a == ord("l")) & (b == ord("l")))
    for found, length in ((marks[short], 2), (pairs[is_pair], 3)):
        starts[found + 1] = False
        ends = found + length
        starts[ends[ends < n]] = True
    return np.flatnonzero(starts)


class Block:
    """Consecutive texts as numbers of their distinct words, which are in order of their names.

    Each part of the text is reduced to its own distinct words before the next is
    split, so memory stays at a few times the text.
    """

    def __init__(self, buffer: np.ndarray, at: np.ndarray):
        names, begins, ends, numbers, counts = [], [], [], [], []
        for rows in text_slices(at, SPLIT_BYTES):
            data = buffer[at[rows.start] : at[rows.stop]]
            chars = np.frombuffer(bytes(data).decode().encode("utf-32-le"), np.uint32)
            # A character begins where its first byte does; continuation bytes are no characters.
            heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            text_at = np.searchsorted(heads, at[rows.start : rows.stop + 1] - at[rows.start])
            start = split_words(chars, text_at) if len(chars) else np.zeros(0, np.int64)
            end = np.append(start[1:], len(chars)) if len(start) else start
            up, down = _POWERS.to(len(chars) + 1)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(chars.astype(np.uint64) + np.uint64(1)) * up[:-1])])
            own, example, number = np.unique(mix((total[end] - total[start]) * down[start]), return_index=True, return_inverse=True)
            names.append(own)
            begins.append(heads[start[example]] + at[rows.start])
            ends.append(heads[end[example]] + at[rows.start])
            numbers.append(number.astype(np.int32))
            counts.append(np.diff(np.searchsorted(start, text_at)))
        self.counts = np.concatenate(counts)
        self.names, example = np.unique(np.concatenate(names), return_index=True)
        self.numbers = np.concatenate([np.searchsorted(self.names, own).astype(np.int32)[n] for own, n in zip(names, numbers)])
        self._buffer, self._begin, self._end = buffer, np.concatenate(begins)[example], np.concatenate(ends)[example]

    def words(self) -> Iterator[bytes]:
        for begin, end in zip(self._begin.tolist(), self._end.tolist()):
            yield self._buffer[begin:end].tobytes()


def _blocks(batches: Iterator[pa.RecordBatch], pack: Callable[[int, pa.Array, Block], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What `pack` makes of each block, given the number of its first row and its rows' ids. One block is held at a time."""
    for batch in batches:
        buffer, at = text_bytes(batch.column(2))
        for rows in text_slices(at, BLOCK_BYTES):
            ids = batch.column(1).slice(rows.start, rows.stop - rows.start)
            yield pack(batch.column(0)[rows.start].as_py(), ids, Block(buffer, at[rows.start : rows.stop + 1]))


def _distinct_words(number: int, _: pa.Array, block: Block) -> pa.RecordBatch:
    words = list(block.words())
    group = (block.names >> np.uint64(64 - GROUP_BITS)).astype(np.int32)
    first = np.flatnonzero(np.diff(group, prepend=-1))
    packed = [_BETWEEN.join(words[i:j]) for i, j in zip(first.tolist(), [*first[1:].tolist(), len(words)])]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(first), number, np.int64)), pa.array(group[first]), pa.array(packed, pa.binary())],
        ["block", "group", "words"],
    )


def _positions(number: int, ids: pa.Array, block: Block) -> pa.RecordBatch:
    ends = np.cumsum(block.counts)
    packed = [
        pa.compress(block.numbers[e - c : e], codec="zstd", asbytes=True) if c else b""
        for e, c in zip(ends.tolist(), block.counts.tolist())
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(ids), number, np.int64)), ids, pa.array(block.counts.astype(np.int64)), pa.array(packed, pa.binary())],
        ["block", "id", "n_words", "slots"],
    )


@lru_cache(2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's contents; by default `byte_bpe_50k.tiktoken` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _ragged(lengths: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The positions `start[i] .. start[i] + lengths[i]` for all i, one after the other."""
    before = np.cumsum(lengths) - lengths
    out = np.repeat((start - before).astype(np.int32), lengths)
    out += np.arange(len(out), dtype=np.int32)
    return out


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: one row per input row with the id and `ids`.

    Texts are split by PATTERN and each word is encoded by `ranks` without special
    tokens. A null text has no ids, like an empty one; repeated rows are encoded
    each; an empty input gives an empty result; other columns are ignored.

    Blocks of texts send their distinct words, packed in groups by name, through one
    shuffle that brings equal words together, where each is encoded once. The ids go
    back to the block and meet the texts' word numbers, in order of position. Memory
    is bounded by a block and by the encoded words that a task remembers: beyond
    REMEMBERED_WORDS in one group it starts anew, and may encode a word again.

    The input must give the same rows in the same order when it is read again, as
    tables in files do.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    shared = spark.sparkContext.broadcast(ranks)

    def encode_words(batches):
        encoding, last, known = _encoding(shared.value), None, {}
        for batch in batches:
            out = []
            for group, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if group != last or len(known) > REMEMBERED_WORDS:
                    last, known = group, {}
                words = packed.split(_BETWEEN)
                for word in words:
                    if word not in known:
                        known[word] = np.array([*encoding.encode_ordinary(word.decode()), _END], np.int32).tobytes()
                out.append(b"".join(map(known.__getitem__, words)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())], ["block", "group", "tokens"])

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        in_order = words.sort_by("group").column("tokens").to_pylist()
        flat = np.frombuffer(b"".join(in_order), np.int32)
        ends = np.flatnonzero(flat == _END)
        starts = np.concatenate([[0], ends + 1])[:-1]
        counts = texts.column("n_words").to_numpy()
        slots = [
            np.frombuffer(pa.decompress(packed, decompressed_size=4 * n, codec="zstd", asbytes=True), np.int32)
            for packed, n in zip(texts.column("slots").to_pylist(), counts.tolist())
            if n
        ]
        slots = np.concatenate(slots) if slots else np.zeros(0, np.int32)
        lengths = (ends - starts)[slots]
        ids = flat[_ragged(lengths, starts[slots])]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return pa.table({"id": texts.column("id"), "ids": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))})

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = (
        rows.mapInArrow(partial(_blocks, pack=_distinct_words), "block long, group int, words binary")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(encode_words, "block long, group int, tokens binary")
    )
    texts = rows.mapInArrow(partial(_blocks, pack=_positions), f"block long, id {id_type}, n_words long, slots binary")
    joined = texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(assemble, f"id {id_type}, ids array<int>")
    return joined.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """Add `decoded`, the bytes that the ids stand for, by the table of each token's bytes.

    Null ids give null, no ids give no bytes. An id outside the table raises IndexError.
    """
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        encoding = _encoding(shared.value)
        token = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
        for batch in batches:
            for part in (batch.slice(i, DECODED_ROWS) for i in range(0, batch.num_rows, DECODED_ROWS)):
                rows = (ids.values for ids in part.column(ids_col))  # one text's ids at a time
                decoded = [None if ids is None else b"".join(map(token.__getitem__, ids.to_numpy().tolist())) for ids in rows]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
