"""Find credentials in texts, also under layers of encoding.

Three kinds are searched: ``assign`` (a password, token or key that is given a
value), ``access`` (access key ids) and ``hex`` (long hexadecimal strings).

A worklist holds the layers of a text still to be read, at first the text itself.
Each layer is scanned; then its percent escapes, Unicode escapes, base64 runs and
compressed data are unwrapped into new layers, until none is left. A layer that
was read before at the same place is not read again, which also ends data that
unpacks to itself. Every layer knows which characters of the text it stems from,
so a match deep inside is reported as the span that hides it.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: A name of a secret and its value; letters of the name match in either case.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
LEAST_VALUE = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

PERCENT = re.compile(r"%([0-9A-Fa-f]{2})")
UNICODE = re.compile(r"\\u\{?([0-9A-Fa-f]{4,6})\}?|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
#: Full lines of wrapped base64 and a last line; 16 characters hold 12 bytes, too few for any secret.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{60,}\r?\n)*[A-Za-z0-9+/_-]{16,}")
PACKED = re.compile("\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")

#: Unpacked data is read in pieces of this many bytes, which overlap by OVERLAP.
PIECE, OVERLAP = 1 << 24, 1 << 16

Span = tuple[int, int]
Locate = Callable[[int, int], Span]


def find_secrets(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of every secret that stands openly in ``text``; kind indexes KINDS."""
    for match in ASSIGNMENT.finditer(text):
        if len(match[2]) >= LEAST_VALUE:
            yield match.start(), 0, match.end()
    for kind, pattern in ((1, ACCESS_KEY), (2, HEX)):
        for match in pattern.finditer(text):
            yield match.start(), kind, match.end()


def _character(match: re.Match) -> str:
    digits = next(group for group in match.groups() if group)
    code = int(digits, 10 if match.lastindex == 4 else 16)
    return chr(code) if code < 0x110000 else "\ufffd"


def unescape(text: str, pattern: re.Pattern, locate: Locate) -> Iterator[tuple[str, Locate]]:
    """The text with each escape replaced by its character."""
    parts, places, shifts, end, shift = [], [], [0], 0, 0
    for match in pattern.finditer(text):
        parts += (text[end:match.start()], _character(match))
        end = match.end()
        places.append(match.start() - shift)
        shift += end - match.start() - 1
        shifts.append(shift)
    if places:
        def place(start: int, stop: int) -> Span:
            return locate(start + shifts[bisect_left(places, start)], stop + shifts[bisect_left(places, stop)])
        yield "".join(parts) + text[end:], place


def decode_base64(text: str, locate: Locate) -> Iterator[tuple[str, Locate]]:
    """The bytes of every base64 run as characters, from each of its first four characters on.

    A run may begin with letters that do not belong to the data, such as a path.
    """
    for match in BASE64.finditer(text):
        begin, run = match.start(), match[0]
        kept = [i for i, c in enumerate(run) if c not in "\r\n"] if "\n" in run else range(len(run))
        letters = run.replace("\r", "").replace("\n", "").replace("-", "+").replace("_", "/")
        for skip in range(4):
            part = letters[skip:]
            part = part[:len(part) - (len(part) % 4 == 1)]

            def place(start: int, stop: int, skip=skip, begin=begin, kept=kept, last=len(part)) -> Span:
                first, end = start * 8 // 6, min(last, -(-stop * 8 // 6))
                return locate(begin + kept[skip + first], begin + kept[skip + end - 1] + 1)
            yield base64.b64decode(part + "=" * (-len(part) % 4)).decode("latin-1"), place


def _unpacker(magic: str):
    if magic.startswith("BZh"):
        return bz2.BZ2Decompressor()
    if magic.startswith("\xfd"):
        return lzma.LZMADecompressor()
    return zlib.decompressobj(zlib.MAX_WBITS | 32)


def unpack(text: str, locate: Locate) -> Iterator[tuple[str, Locate]]:
    """Compressed data that starts anywhere in a decoded layer, piece by piece."""
    for match in PACKED.finditer(text):
        unpacker, data, before = _unpacker(match[0]), text[match.start():].encode("latin-1", "replace"), b""
        span = locate(match.start(), len(text))
        while True:
            try:
                piece = unpacker.decompress(data, PIECE)
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                break
            if not piece:
                break
            yield (before + piece).decode("latin-1"), lambda start, stop, span=span: span
            before, data = piece[-OVERLAP:], getattr(unpacker, "unconsumed_tail", b"")
            if unpacker.eof:
                break


def layers(text: str, locate: Locate, decoded: bool) -> Iterator[tuple[str, Locate]]:
    """Every layer that is wrapped directly in this one."""
    if "%" in text:
        yield from unescape(text, PERCENT, locate)
    if "\\" in text or "&#" in text:
        yield from unescape(text, UNICODE, locate)
    yield from decode_base64(text, locate)
    if decoded:
        yield from unpack(text, locate)


def hidden_secrets(text: str) -> set[tuple[int, int, int]]:
    """(start, kind, end) of secrets under at least one layer of encoding, as spans of ``text``."""
    found, seen = set(), {(hash(text), 0, len(text))}
    worklist = [layers(text, lambda start, stop: (start, stop), False)]
    while worklist:
        layer = next(worklist[-1], None)
        if layer is None:
            worklist.pop()
            continue
        content, locate = layer
        if not content or (mark := (hash(content), *locate(0, len(content)))) in seen:
            continue
        seen.add(mark)
        for start, kind, stop in find_secrets(content):
            first, last = locate(start, stop)
            found.add((first, kind, last))
        worklist.append(layers(content, locate, True))
    return found


def spans_text(spans) -> str:
    """``kind:start:end`` of each span, by start and then kind, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document, as spans of code points with an exclusive end.

    Returns one row per row of ``docs``: doc_id; n_assign, n_access and n_hex, how
    many secrets stand openly in the text; ``open_spans``, which these are; and
    ``spans``, which adds those found under encodings. Null and empty texts have
    none. Repeated rows are scanned alike, other columns are ignored, and an empty
    table gives an empty result.
    """
    def scan(batches):
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                plain = list(find_secrets(text))
                kinds = [kind for _, kind, _ in plain]
                rows.append((*map(kinds.count, range(len(KINDS))), spans_text(plain),
                             spans_text({*plain, *hidden_secrets(text)})))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)],
                                             names=["doc_id", "n_assign", "n_access", "n_hex", "open_spans", "spans"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {doc_id}, n_assign long, n_access long, n_hex long, open_spans string, spans string")
