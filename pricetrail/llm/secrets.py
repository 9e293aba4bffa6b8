"""Secret scans through nested encodings."""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.session import ship_package

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

#: URL and Unicode escapes; an escaped escape sign (`%2541`, `\\u0041`) is undone in the same step.
ESCAPE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})|(?<!\\)\\++(?:u005[Cc])*u([0-9A-Fa-f]{4})")
_DIGITS = "[A-Za-z0-9+/_-]"
_BREAK = r"[\x20\t]*+(?:\r\n?|\n|\\r\\n|\\n)[\x20\t>]*+"
#: Base64 text, also when it is wrapped over several lines.
BASE64 = re.compile(rf"{_DIGITS}{{16,}}+(?:{_BREAK}{_DIGITS}++)*+={{0,2}}")
LINE = re.compile(rf"(?:^|{_BREAK})({_DIGITS}+)")
STANDARD = str.maketrans("-_", "+/")
#: The first bytes of gzip data, and of zlib data without a preset dictionary.
PACKED = re.compile(
    b"|".join(
        [re.escape(b"\x1f\x8b\x08")]
        + [re.escape(bytes([a, b])) for a in range(0x08, 0x80, 0x10) for b in range(256) if (a * 256 + b) % 31 == 0 and not b & 0x20]
    )
)
#: Unfolded data is scanned to its end, in parts of about this many bytes.
PART_BYTES = 1 << 24
#: What the end of one part and the start of the next share, so that encodings up to this long are whole in one of them.
SHARED_BYTES = 1 << 20
#: Compressed data is read in pieces of this many bytes: damage costs only what follows it.
PIECE_BYTES = 256

Span = tuple[int, int, str]
#: A decoded text, and where a part of it stands in the text it comes from.
Layer = tuple[str, Callable[[int, int], tuple[int, int]]]


def scan(text: str) -> list[Span]:
    """Spans (start, end, kind) of secrets written plainly in `text`, in order."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _unescape(text: str) -> Layer | None:
    """The whole text without its escapes; None if it has none. An escaped byte becomes one character."""
    parts, said_at, text_at, done, size = [], [0], [0], 0, 0
    for m in ESCAPE.finditer(text):
        size += m.start() - done
        parts += text[done : m.start()], chr(int(m[1] or m[2], 16))
        said_at += size, size + 1
        text_at += m.start(), m.end()
        done, size = m.end(), size + 1
    if not done:
        return None

    def start(at: int) -> int:
        i = bisect_right(said_at, at) - 1
        return text_at[i] + at - said_at[i]

    def end(at: int) -> int:
        i = bisect_right(said_at, at - 1) - 1
        return text_at[i + 1] if i % 2 else text_at[i] + at - said_at[i]

    return "".join(parts) + text[done:], lambda a, b: (start(a), end(b))


def _base64(m: re.Match) -> Iterator[Layer]:
    """What a run says from each of its first four characters on: plain text, such as a path, may precede the code.

    A part's place is that of the lines that hold it.
    """
    lines = [x.span(1) for x in LINE.finditer(m[0].rstrip("="))]
    code = "".join(m[0][a:b] for a, b in lines).translate(STANDARD)
    line_at = [0]
    for a, b in lines:
        line_at.append(line_at[-1] + b - a)
    for skip in range(4):
        run = code[skip:]
        run = run[: len(run) - (len(run) % 4 == 1)]

        def place(a: int, b: int, skip: int = skip) -> tuple[int, int]:
            first = bisect_right(line_at, skip + a * 4 // 3) - 1
            last = bisect_right(line_at, skip + (b * 4 + 2) // 3 - 1) - 1
            return m.start() + lines[first][0], m.end() if last == len(lines) - 1 else m.start() + lines[last][1]

        yield binascii.a2b_base64(run + "=" * (-len(run) % 4)).decode("latin-1"), place


def _unpack(data: bytes, at: int) -> Iterator[tuple[bytes, int]]:
    """Unfold the gzip or zlib data from `at` on, as far as it is sound, in parts with the place reached."""
    opened, out = zlib.decompressobj(47), bytearray()
    try:
        while at < len(data) and not opened.eof:
            piece = data[at : at + PIECE_BYTES]
            out += opened.decompress(piece)
            at += len(piece) - len(opened.unused_data)
            if len(out) > PART_BYTES:
                yield bytes(out), at
                del out[:-SHARED_BYTES]
    except zlib.error:
        pass
    yield bytes(out), at


def _packed(text: str) -> Iterator[Layer]:
    """What the compressed data in a decoded text says, wherever it starts."""
    data, at = text.encode("latin-1", "replace"), 0
    while m := PACKED.search(data, at):
        at = m.start() + 1
        parts = _unpack(data, m.start())
        first, end = next(parts)
        if len(first) > PART_BYTES:  # more may follow, and a secret's place is all of the data
            for _, end in _unpack(data, m.start()):
                pass

        def place(a: int, b: int, span: tuple[int, int] = (m.start(), end)) -> tuple[int, int]:
            return span

        yield first.decode("latin-1"), place
        for out, _ in parts:
            yield out.decode("latin-1"), place


def layers(text: str, decoded: bool) -> Iterator[Layer]:
    """Everything that `text` says in one encoding; only a decoded text can hold compressed bytes."""
    if plain := _unescape(text):
        yield plain
    for m in BASE64.finditer(text):
        yield from _base64(m)
    if decoded:
        yield from _packed(text)


def hidden(text: str) -> list[Span]:
    """Secrets inside encoded parts, at any depth, as spans of `text` that hold them.

    A worklist holds what is still to be decoded of each open layer, with the steps that lead
    back to `text`. Every layer is scanned and its own encoded parts join the list, readable or not,
    until no new layer appears; a layer seen before in the same place is not opened
    again, so encodings that lead back to themselves end. Bytes are read as Latin-1:
    secrets are ASCII, so no other byte can hide or damage one.
    """
    found, seen = set(), set()
    work = [(layers(text, False), None)]
    while work:
        inner, outer = work[-1]
        said, place = next(inner, (None, None))
        if said is None:
            work.pop()
            continue
        trail = (place, outer)

        def locate(a: int, b: int, trail=trail) -> tuple[int, int]:
            while trail:
                place, trail = trail
                a, b = place(a, b)
            return a, b

        if not said:
            continue
        mark = (*locate(0, len(said)), blake2b(said.encode(errors="surrogatepass"), digest_size=16).digest())
        if mark in seen:
            continue
        seen.add(mark)
        found.update((*locate(start, end), kind) for start, end, kind in scan(said))
        work.append((layers(said, True), trail))
    return sorted(found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text: passwords and tokens set to a value, access keys, long hex strings.

    Returns one row per input row: the id, `plain` (spans written plainly) and
    `hidden` (spans of URL-encoded, Unicode-escaped, base64 or compressed text that
    holds a secret at any depth; for base64 these are whole lines of code). A span is `start`, `end` (code points, end
    exclusive) and `kind`.

    A null text has no spans, like an empty one. Repeated rows are scanned each, an
    empty input gives an empty result, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    span = "array<struct<start:int,end:int,kind:string>>"
    id_type = docs.schema[id_col].dataType.simpleString()
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches):
        for batch in batches:
            plain, inner = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                spans = scan(text)
                deep = set(hidden(text)).difference(spans)
                plain.append([dict(zip(("start", "end", "kind"), s)) for s in spans])
                inner.append([dict(zip(("start", "end", "kind"), s)) for s in sorted(deep)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(plain, kind), pa.array(inner, kind)], ["id", "plain", "hidden"]
            )

    found = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {id_type}, plain {span}, hidden {span}")
    return found.withColumnRenamed("id", id_col)
