"""Find benchmark questions inside documents, also with other numbers and names.

Texts are reduced to templates: numbers, names and units become typed
placeholders, also where they are written as one word (5km, €5). Windows of template words from the benchmark are looked up by hash
in every document. Where a window matches, the values behind the placeholders
must correspond one to one over the whole passage, as they do when a question is asked anew with other
values, but not when two sentences merely look alike. Names are told by their
capital, so windows are also looked up with names as plain words, which finds
copies in other case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eurotally.llm.common import mix, text_blocks

NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million""".split()
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg pound pounds ounce ounces ml l litre litres
    liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros percent degrees min mins sec secs hr hrs lb lbs oz kilometers kilometres
    kilograms grams meters metres °c °f""".split()
SIGNS = "$ ¢ £ ¥ € ₹ ₩ ₽ ₺ ₫ ₪ ₦ ₱ ฿ %".split()
#: Fewest words of a window that must not be placeholders, for it to match with other values.
LITERALS = 4
#: Items without such a window match as they are, if they have this many words.
LEAST_WORDS = 5
_EDGES = re.compile(rb"^[^0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff]+$")
_NUMBER = re.compile(rb"[0-9][0-9.,:/]*(st|nd|rd|th)?")
_SIGN = "[A-Za-z]{0,3}(?:" + "|".join(map(re.escape, SIGNS)) + ")"
_SIGN_ALONE = re.compile(rf"[(]*({_SIGN})[.,;:!?)]*".encode())
_DIGIT = re.compile(rb"[0-9]")
#: A number with a sign before it or a unit or sign after it, in one word.
_JOINED = re.compile(rf"[^\w{''.join(SIGNS)}]*({_SIGN})?([0-9](?:[0-9.,:/]*[0-9])?)(?:-?({_SIGN}|°?[^\W\d_]+(?:/[^\W\d_]+)?[²³]?))?[^\w{''.join(SIGNS)}]*")
_FIXED = {word.encode(): 1 for word in NUMBER_WORDS} | {word.encode(): 3 for word in UNITS}


def fold(word: bytes) -> bytes:
    """The word without regard to case, in any script."""
    return word.lower() if word.isascii() else word.decode(errors="surrogateescape").casefold().encode(errors="surrogateescape")


def bare(word: bytes) -> bytes:
    """The word without punctuation around it."""
    sign = _SIGN_ALONE.fullmatch(word)
    return sign[1] if sign else _EDGES.sub(b"", word)


def split_joined(word: bytes) -> list[bytes]:
    """The number and the units or signs of a word such as 5km or €5, number first; else the word alone."""
    found = _JOINED.fullmatch(word.decode(errors="surrogateescape")) if _DIGIT.search(word) else None
    if not found or (found[3] or "").lower() in ("st", "nd", "rd", "th"):
        return [word]
    parts = [part.encode() for part in (found[2], found[1], found[3]) if part]
    return parts if len(parts) > 1 else [word]


#: Words, their codes, and the place in the text of each.
Coding = tuple[list[bytes], np.ndarray, np.ndarray]


class Templates(dict):
    """The template code of each word: 1 to 3 for placeholders, else a hash of the bare case-folded word.

    A word that joins a number to a unit or sign has code 0 and is to be split.
    """

    def __init__(self) -> None:
        super().__init__()
        self.names: dict[bytes, int] = {}

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
            self.names.clear()
        if len(split_joined(word)) > 1:
            self[word] = 0
            return 0
        alone = bare(word)
        folded = fold(alone)
        code = 1 if _NUMBER.fullmatch(folded) else 3 if _SIGN_ALONE.fullmatch(alone) else _FIXED.get(folded, 0)
        plain = int.from_bytes(blake2b(folded, digest_size=8).digest()) | 4
        if not code:
            letters = alone.decode(errors="ignore")
            if len(letters) > 1 and letters[0].isupper() and letters[1:].islower():
                code = 2
                self.names[word] = plain
        self[word] = code = code or plain
        return code

    def codes(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))

    def codings(self, words: list[bytes]) -> list[Coding]:
        """The text as templates, and where it holds names, the same with names as plain words.

        Where signs are joined to numbers, both also without these signs, as
        the same amount may be written without any.
        """
        codes, place = self.codes(words), np.arange(len(words))
        joined = np.flatnonzero(codes == 0).tolist()
        found = []
        if joined:
            split, counts, signs, last = [], np.ones(len(words), dtype=np.int64), [], 0
            for i in joined:
                split += words[last:i]
                parts = split_joined(words[i])
                signs += [len(split) + n for n, part in enumerate(parts) if _SIGN_ALONE.fullmatch(part)]
                split += parts
                counts[i], last = len(parts), i + 1
            words, place = split + words[last:], np.repeat(place, counts)
            codes = self.codes(words)
            if signs:
                left = np.delete(np.arange(len(words)), signs)
                found.append(([words[i] for i in left.tolist()], codes[left], place[left]))
        found.append((words, codes, place))
        return found + [(words, self._plain(words, codes), place) for words, codes, place in found if (codes == 2).any()]

    def _plain(self, words: list[bytes], codes: np.ndarray) -> np.ndarray:
        plain = codes.copy()
        for i in np.flatnonzero(codes == 2).tolist():
            if words[i] not in self.names:
                self.__missing__(words[i])
            plain[i] = self.names[words[i]]
        return plain


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` codes in a row; there must be as many."""
    return mix(np.convolve(codes, np.cumprod(np.full(size, 0x9E3779B97F4A7C15, dtype=np.uint64)), "valid"))


def slots(words: list[bytes], codes: np.ndarray) -> list[bytes]:
    """The values behind the placeholders, in order."""
    return [fold(bare(word)) for word, code in zip(words, codes) if code <= 3]


def one_to_one(pairs: set[tuple[bytes, bytes]]) -> bool:
    """Whether the values of two passages correspond one to one."""
    return len(pairs) == len({asked for asked, _ in pairs}) == len({found for _, found in pairs})


def passages(places: Iterable[int]) -> Iterator[list[int]]:
    """Cut sorted places into runs without gaps."""
    run: list[int] = []
    for place in places:
        if run and place > run[-1] + 1:
            yield run
            run = []
        run.append(place)
    if run:
        yield run


Windows = dict[int, dict[int, list[tuple[int, list[bytes]]]]]


def benchmark_windows(items: Iterable[tuple[int, str]], width: int, most: int) -> Iterator[Windows]:
    """Blocks of benchmark windows: window width -> hash -> (item, values), about ``most`` windows each.

    An item shorter than ``width`` is one window of its own length.
    """
    templates, block, held = Templates(), {}, 0
    for item, text in items:
        for words, codes, _ in templates.codings((text or "").encode().split()):
            size = min(width, len(words))
            if not size:
                continue
            hashes = windows(codes, size)
            telling = np.convolve(codes > 3, np.ones(size, dtype=int), "valid") >= LITERALS
            if not telling.any() and len(words) >= LEAST_WORDS:
                telling[:] = True
            for i, h in enumerate(hashes.tolist()):
                if telling[i]:
                    entry = (item, slots(words[i:i + size], codes[i:i + size]))
                    same = block.setdefault(size, {}).setdefault(h, [])
                    if entry not in same[-1:]:
                        same.append(entry)
                        held += 1
        if held >= most:
            yield block
            block, held = {}, 0
    if block:
        yield block


def matches(text: bytes, templates: Templates, block: Windows, keys: dict[int, np.ndarray]) -> dict[int, list[int]]:
    """Items found in one text: item -> windows, how many of them with other values, first word.

    Windows in a row form a passage, whose values are compared as a whole.
    """
    met: dict[int, dict[int, tuple[bool, set]]] = {}
    for words, codes, places in templates.codings(text.split()):
        for size, known in keys.items():
            if len(words) < size:
                continue
            hashes = windows(codes, size)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for i in np.flatnonzero(known[place] == hashes).tolist():
                values = slots(words[i:i + size], codes[i:i + size])
                telling = (codes[i:i + size] > 3).sum() >= LITERALS
                for item, asked in block[size][int(hashes[i])]:
                    if telling or asked == values:
                        equal, pairs = met.setdefault(item, {}).get(int(places[i]), (False, set()))
                        met[item][int(places[i])] = (equal or asked == values, pairs | set(zip(asked, values)))
    found: dict[int, list[int]] = {}
    for item, at in met.items():
        for run in passages(sorted(at)):
            if one_to_one(set().union(*(at[i][1] for i in run))):
                row = found.setdefault(item, [0, 0, run[0]])
                row[0] += len(run)
                row[1] += sum(not at[i][0] for i in run)
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13, most: int = 500_000) -> DataFrame:
    """Documents that hold a benchmark item, or ``width`` words in a row of one.

    Returns a row per document and item: doc_id, item_id, windows (matching
    windows), changed (those with other numbers, names or units) and first_word.
    Whole documents are searched. The benchmark is taken in blocks of about
    ``most`` windows, each of which is broadcast and joined with all documents,
    so its size is not limited. Null and empty texts match nothing. Items with
    fewer than LITERALS words besides placeholders are found with the same values
    only, and not at all when shorter than LEAST_WORDS. Rows that share a doc_id
    share their matches, other columns are ignored, and an empty table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    narrow = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = (f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, item_id long, "
              "windows long, changed long, first_word long")
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").toLocalIterator()

    def search(block: Windows) -> DataFrame:
        shared = context.broadcast(block)

        def run(batches):
            asked, templates = shared.value, Templates()
            keys = {size: np.array(sorted(known), dtype=np.uint64) for size, known in asked.items()}
            for batch in batches:
                ids = batch.column("doc_id")
                for start, texts in text_blocks(range(len(ids)), batch.column("text").to_pylist()):
                    rows = [(n, item, *row) for n, text in zip(start, texts)
                            for item, row in matches(text, templates, asked, keys).items()]
                    if rows:
                        place, *columns = map(pa.array, zip(*rows))
                        yield pa.RecordBatch.from_arrays([ids.take(place), *columns], names=[
                            "doc_id", "item_id", "windows", "changed", "first_word"])

        return narrow.mapInArrow(run, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for block in benchmark_windows(items, width, most):
        found = found.unionByName(search(block))
    return (found.groupBy("doc_id", "item_id").agg(
        F.sum("windows").alias("windows"), F.sum("changed").alias("changed"), F.min("first_word").alias("first_word")))
