"""Group spelling variants: words that differ by one letter, led by their most frequent form.

The vocabulary is held as minimal acceptors, automata that share all equal ends of
words. Composing such an acceptor with a transducer that makes exactly one edit,
and with the acceptor again, accepts the pairs of words that are one edit apart.
Before the edit both words follow the same path, so the composition is a walk over
single states; after it, a walk over pairs of states.

The work is split by the state a word has reached after its first half: two words
that differ later share it. Words that differ in their first half share the second
one and meet in an acceptor of reversed words. Every pair meets exactly once.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eurotally.llm.common import stored

#: Words that are too short or too rare have no group.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: How many times as frequent a form must be as its variant.
DOMINANCE = 5
#: One in so many words of a document loses a letter, as if mistyped.
TYPO_RATE = 199
#: Most distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000

RUN = re.compile("[a-zÀ-ÿ]{%d,}" % LEAST_LETTERS)


def count_words(docs: DataFrame, typo_rate: int = TYPO_RATE) -> DataFrame:
    """Occurrences (word, n) of runs of letters in whole texts, A to Z lower-cased.

    One in ``typo_rate`` words of a document, chosen by the checksum of
    ``<doc_id>:<word>``, loses one letter. A null doc_id counts as empty.
    """
    def count(batches):
        def flush():
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                              names=["word", "n"])

        held: Counter[str] = Counter()
        for batch in batches:
            for doc_id, value in zip(batch.column("id").to_pylist(), batch.column("text")):
                runs = RUN.findall((value.as_py() or b"").lower().decode())
                held.update(runs)
                start = zlib.crc32(f"{doc_id or ''}:".encode())
                checksums = {run: zlib.crc32(run.encode(), start) for run in set(runs)}
                mistyped = {run: checksum % len(run) for run, checksum in checksums.items() if not checksum % typo_rate}
                for run, times in Counter(filter(mistyped.__contains__, runs) if mistyped else ()).items():
                    cut = mistyped[run]
                    held[run] -= times
                    held[run[:cut] + run[cut + 1:]] += times
                if len(held) > HELD_WORDS:
                    yield flush()
                    held.clear()
        yield flush()

    texts = docs.select(F.col("doc_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The minimal automaton that accepts the given words, which must be sorted and distinct."""

    def __init__(self, words: list[str]) -> None:
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        known: dict[tuple, int] = {}
        path: list[list] = [[False, {}]]
        before = ""

        def close(depth: int) -> None:
            """Turn states of the last word below ``depth`` into states of the automaton, equal ones into one."""
            while len(path) > depth:
                final, arcs = path.pop()
                state = known.setdefault((final, *arcs.items()), len(self.final))
                if state == len(self.final):
                    self.final.append(final)
                    self.arcs.append(arcs)
                if path:
                    path[-1][1][before[len(path) - 1]] = state

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            close(shared + 1)
            path += ([False, {}] for _ in word[shared:])
            path[-1][0] = True
            before = word
        close(0)
        self.start = len(self.final) - 1

    def shared_ends(self, left: int, right: int, unless: str = "") -> Iterator[str]:
        """Ends accepted from both states, except those starting with ``unless``."""
        walk = [(left, right, "")]
        while walk:
            left, right, end = walk.pop()
            if self.final[left] and self.final[right]:
                yield end
            others = self.arcs[right]
            walk += ((state, others[letter], end + letter) for letter, state in self.arcs[left].items()
                     if letter in others and (end or letter != unless))

    def one_edit_pairs(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words that are one replaced or one inserted letter apart, each once."""
        walk = [(self.start, "")]
        while walk:
            state, begin = walk.pop()
            arcs = list(self.arcs[state].items())
            for i, (letter, target) in enumerate(arcs):
                walk.append((target, begin + letter))
                for end in self.shared_ends(state, target, unless=letter):
                    yield begin + end, begin + letter + end
                for other, reached in arcs[:i]:
                    for end in self.shared_ends(reached, target):
                        yield begin + other + end, begin + letter + end


def group_pairs(words: list[str], backward: bool, length: int) -> Iterator[tuple[str, str]]:
    """One-edit pairs whose shorter word has ``length`` letters, among words that share a half.

    Backward groups leave out pairs that also share their first half.
    """
    half, order = length // 2, -1 if backward else 1
    for pair in Acceptor(sorted(word[::order] for word in words)).one_edit_pairs():
        a, b = (word[::order] for word in pair)
        if min(len(a), len(b)) == length and not (backward and a[:half] == b[:half]):
            yield a, b


def near_words(words: DataFrame) -> DataFrame:
    """For each (word, n) with a word one edit away: how many there are, and the most frequent one.

    ``best`` holds the negated count and the word, so that the least one is the
    most frequent, ties going to the first in code-point order.
    """
    size = F.char_length("word")
    groups = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
              .where(F.col("length") >= LEAST_LETTERS)
              .select("word", "n", "length", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
              .withColumn("half", F.floor(F.col("length") / 2).cast("int")))
    groups = groups.withColumn("part", F.expr(
        "if(backward, right(word, length - half), left(word, half))")).drop("half")

    def compose(batches):
        key, held = None, {}
        found: dict[str, list] = {}

        def close():
            if len(held) > 1:
                for pair in group_pairs(list(held), key[0], key[1]):
                    for word, near in (pair, pair[::-1]):
                        best = (-held[near], near)
                        seen = found.setdefault(word, [0, best])
                        seen[0] += 1
                        seen[1] = min(seen[1], best)

        def flush():
            counts, best = [v[0] for v in found.values()], [v[1] for v in found.values()]
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(counts, pa.int64()),
                 pa.array([b[0] for b in best], pa.int64()), pa.array([b[1] for b in best], pa.string())],
                names=["word", "near", "less", "other"])

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("backward", "length", "part", "word", "n")]
            for backward, length, part, word, n in zip(*columns):
                if key != (backward, length, part):
                    close()
                    key, held = (backward, length, part), {}
                held[word] = n
            if len(found) > 10_000:
                yield flush()
                found.clear()
        close()
        yield flush()

    keys = ["backward", "length", "part"]
    return (groups.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(compose, "word string, near long, less long, other string")
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("less", "other")).alias("best")))


def follow(forms: DataFrame) -> DataFrame:
    """The last word reached from each (word, form), as (word, root).

    Every pass doubles the steps taken. Counts grow at each step, so chains are short and end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_groups(docs: DataFrame, typo_rate: int = TYPO_RATE) -> DataFrame:
    """Every frequent word with the form it is a variant of.

    Returns word; ``form``, its most frequent near word if that is at least
    DOMINANCE times as frequent, else null; ``root``, the last form that forms lead
    to; n, n_near (how many near words it has) and form_n. Null and empty texts hold
    no words, repeated rows count again, other columns are ignored, and an empty
    table gives an empty result.
    """
    counted = count_words(docs, typo_rate).where((F.col("n") >= LEAST_COUNT) & (F.char_length("word") >= LEAST_LETTERS))
    words = stored(counted, "spelling-words")
    leads = -F.col("best.less") >= DOMINANCE * F.col("n")
    near = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.other")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")), "spelling-near")
    roots = follow(near.where("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
