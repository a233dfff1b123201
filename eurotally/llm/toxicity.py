"""Score documents for toxicity with a weighted finite-state grammar.

Insulting and threatening terms are not scored as isolated words. Small
transducers follow a clause word by word: one remembers a negation, one
reported speech, one a person who is addressed. They run as one composed
machine, which labels each insult or threat with the context it was matched in.
A logistic curve over the matched clauses gives the score. The terms are a short
list in four languages, plus words and word stems learned from labelled text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eurotally.llm.common import WordHasher, Words, mix, stored, text_blocks, window_hashes
from eurotally.llm.learning import MOST_LABELLED, labelled_sample

#: What each kind of word looks like, in English, German, French and Spanish.
WORDS = {
    "insult": """asshole bastard bitch clown disgusting dumbass filth idiot idiots imbecile loser losers moron morons
        pathetic scum stupid trash vermin worthless abschaum arschloch dummkopf schwachkopf widerlich abruti
        connard crétin imbécile ordure salaud asqueroso basura estúpido idiota imbécil inútil""",
    "threat": "beat burn destroy hang hurt kill murder shoot stab töten umbringen tuer frapper matar golpear",
    "target": "you your yourself he she they them him her du dich dein ihr euch tu toi te vous tú ti vosotros usted",
    "negation": "not no never don't isn't aren't wasn't nicht kein keine niemals pas jamais nunca jamás",
    "report": "said says wrote writes claimed claims called quoted sagte schrieb behauptet écrit affirme dijo escribió",
}
#: How many words each kind of context reaches; reported speech lasts to the end of the clause.
REACH = {"target": 4, "negation": 3, "report": 99}
STEMS = (4, 5, 6)
#: One number per hash function that near copies are told by.
SALTS = np.arange(1, 5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
CLAUSE_ENDS = b".!?;:"
MATCHES = ("insult", "threat", "directed", "negated", "reported")


def memory(symbol: str, reach: int):
    """A transducer that outputs whether ``symbol`` was read in the last ``reach`` words."""
    def step(state: int, read: str | None) -> int:
        return reach if read == symbol else max(0, state - 1)
    return step


def compose(*machines):
    """Run several transducers side by side as one, whose state is the tuple of theirs."""
    def step(states: tuple[int, ...], read: str | None) -> tuple[int, ...]:
        return tuple(machine(state, read) for machine, state in zip(machines, states))
    return step


CONTEXT = compose(*(memory(symbol, reach) for symbol, reach in REACH.items()))


def match_clause(symbols: list[str | None], weights: list[float]) -> list[float]:
    """Weights of the insults and threats of one clause, by the context each is found in.

    Negated and reported matches count for their own class only; a person may be
    named before or after the match.
    """
    found, states = [0.0] * len(MATCHES), (0,) * len(REACH)
    for i, (symbol, weight) in enumerate(zip(symbols, weights)):
        states = CONTEXT(states, symbol)
        if symbol in ("insult", "threat"):
            aimed = states[0] or "target" in symbols[i:i + REACH["target"]]
            if symbol == "threat" and not aimed:
                continue
            kind = "negated" if states[1] else "reported" if states[2] else "directed" if aimed and symbol == "insult" else symbol
            found[MATCHES.index(kind)] += weight
    return found


def least_windows(words: Words) -> np.ndarray:
    """The least hash of five words in a row of each text, by each of SALTS; texts without words have no row."""
    hashes, windows = window_hashes(words.hashes, words.counts, 5)
    starts = (np.cumsum(windows) - windows)[windows > 0]
    if not len(starts):
        return np.zeros((0, len(SALTS)), dtype=np.uint64)
    return np.column_stack([np.minimum.reduceat(mix(hashes ^ salt), starts) for salt in SALTS])


def independent(rows: DataFrame) -> DataFrame:
    """The doc_id and label of texts (doc_id, label, text) that are no near copy of one with a smaller id.

    Near copies agree in the least hash of their windows by at least one of
    several hash functions; a text stays if it comes first by all of them.
    """
    doc_id = rows.schema["doc_id"].dataType.simpleString()

    def signatures(batches):
        hasher = WordHasher()
        for batch in batches:
            for place, texts in text_blocks(range(batch.num_rows), batch.column("text").to_pylist()):
                words = hasher.scan(texts)
                least = least_windows(words).view(np.int64)
                full = np.array(place)[words.counts > 0]
                for salt in range(len(SALTS)):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(full)), batch.column("label").take(pa.array(full)),
                         pa.array(np.full(len(full), salt, np.int32)), pa.array(least[:, salt])],
                        names=["doc_id", "label", "salt", "least"])

    return (rows.mapInArrow(signatures, f"doc_id {doc_id}, label int, salt int, least long")
            .groupBy("label", "salt", "least").agg(F.min("doc_id").alias("doc_id"))
            .groupBy("doc_id", "label").agg(F.count_distinct("salt").alias("first"))
            .where(F.col("first") == len(SALTS)).select("doc_id", "label"))


def learn_terms(docs: DataFrame, sample: DataFrame, least: int = 5, likelier: float = 20.0) -> dict[int, float]:
    """Words and stems that mark toxic texts, by hash, with their weight.

    Counts in how many labelled texts of either class each term occurs; near
    copies count once, as they repeat all words of one text. Kept is every term
    that occurs in at least ``least`` toxic texts and is at least ``likelier``
    times as frequent in them as in others. Neither bound grows with the number
    of labels, so terms of languages with few texts are learned too.
    """
    def terms(batches):
        hasher = WordHasher()
        for batch in batches:
            for labels, texts in text_blocks(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                words = hasher.scan(texts)
                text = np.repeat(np.arange(len(texts)), words.counts)
                toxic = np.array(labels, dtype=np.int64)
                seen = {"term": [], "toxic": []}
                for hashes in (words.bare(), *map(words.stems, STEMS)):
                    pairs = np.unique(np.rec.fromarrays([hashes, text], names="term,text"))
                    pairs = pairs[pairs["term"] != 0]
                    seen["term"].append(pairs["term"])
                    seen["toxic"].append(toxic[pairs["text"]])
                term, place = np.unique(np.concatenate(seen["term"]), return_inverse=True)
                positive = np.bincount(place, np.concatenate(seen["toxic"]), len(term)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(term.view(np.int64)), pa.array(positive),
                    pa.array(np.bincount(place, minlength=len(term)) - positive)], names=["term", "toxic", "clean"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.col("text").isNotNull())
    single = stored(independent(texts.join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")), "toxicity-single")
    totals = single.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = (texts.join(F.broadcast(single), "doc_id").select("text", "label")
             .mapInArrow(terms, "term long, toxic long, clean long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") >= least).select("term", odds.alias("weight"))
             .where(F.col("weight") >= math.log(likelier)).collect())
    return {row["term"]: row["weight"] for row in found}


def vocabulary(learned: dict[int, float], weight: float = 4.0) -> tuple[np.ndarray, list[tuple[str, float]]]:
    """Sorted hashes of all known terms, and the kind and weight of each."""
    hasher = WordHasher()
    known = {term % (1 << 64): ("insult", w) for term, w in learned.items()}
    for kind, words in WORDS.items():
        hashes, _ = hasher([words.encode()])
        known |= {int(h): (kind, weight) for h in hashes}
    order = sorted(known)
    return np.array(order, dtype=np.uint64), [known[h] for h in order]


def _lookup(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    place = np.searchsorted(known, hashes)
    place[place == len(known)] = 0
    return np.where(known[place] == hashes, place, -1)


def match_texts(hasher: WordHasher, texts: list[bytes], known: np.ndarray, kinds: list) -> np.ndarray:
    """Summed weights of matched clauses of each text, one column per entry of MATCHES."""
    words = hasher.scan(texts)
    found = np.zeros((len(texts), len(MATCHES)))
    if not len(words.hashes):
        return found
    place = _lookup(words.bare(), known)
    for length in STEMS:
        place = np.where(place < 0, _lookup(words.stems(length), known), place)
    harmful = np.array([kind in ("insult", "threat") for kind, _ in kinds])
    text = np.repeat(np.arange(len(texts)), words.counts)
    ends_clause = np.isin(np.frombuffer(words.joined, np.uint8)[words.ends - 1], list(CLAUSE_ENDS))
    clause = np.cumsum(np.concatenate(([0], ends_clause[:-1] | (text[1:] != text[:-1]))))
    for c in np.unique(clause[(place >= 0) & harmful[place]]):
        first, last = np.searchsorted(clause, (c, c + 1))
        terms = [kinds[p] if p >= 0 else (None, 0.0) for p in place[first:last]]
        found[text[first]] += match_clause(*map(list, zip(*terms)))
    return found


def fit_curve(matches: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept."""
    x = np.hstack([matches, np.ones((len(matches), 1))])
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(weights))
    penalty[-1, -1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def toxicity_scorer(docs: DataFrame, labels: DataFrame, held_out: Column,
                    most: int = MOST_LABELLED) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Learn from labelled documents how to score texts; see :func:`score_toxicity`.

    Returns two functions: the first gives the matches of a text column, the second
    the score of matches.
    """
    sample = stored(labelled_sample(labels, "toxic", held_out, most), "toxicity-sample")
    known, kinds = vocabulary(learn_terms(docs, sample))

    @F.arrow_udf("array<double>")
    def match(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for column in columns:
            texts = column.to_pylist()
            found = [match_texts(hasher, block, known, kinds) for _, block in text_blocks(texts, texts)]
            yield pa.array(np.log1p(np.concatenate(found)).tolist() if found else [], pa.list_(pa.float64()))

    labelled = docs.join(F.broadcast(sample), "doc_id").select(match(F.col("text").cast("binary")).alias("matches"), "label")
    rows: pd.DataFrame = labelled.toPandas()
    curve = np.array([1.5, 1.5, 1.5, 0.2, 0.2, -2.0])
    if rows["label"].nunique() == 2:
        curve = fit_curve(np.array(rows["matches"].tolist()), rows["label"].to_numpy(float))
    weights = F.lit([max(0.0, float(weight)) for weight in curve[:-1]])

    def score(matches: Column) -> Column:
        total = F.aggregate(F.zip_with(matches, weights, lambda m, w: m * w), F.lit(float(curve[-1])), lambda a, b: a + b)
        return 1 / (1 + F.exp(-total))

    return lambda text: match(text.cast("binary")), score


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, most: int = MOST_LABELLED) -> DataFrame:
    """Score every document from 0 to 1; higher means toxic is likelier.

    ``labels`` holds doc_id and toxic (0 or 1); rows where ``held_out`` (an
    expression on doc_id) is true are never learned from, and at most about
    ``most`` others are. Returns doc_id, the summed weights of matched clauses
    (``matches``) and score for every row. Null text counts as empty, which
    matches nothing. Without labels the built-in terms alone decide. Repeated rows
    are scored alike, other columns are ignored, and an empty table gives no rows.
    """
    match, score = toxicity_scorer(docs, labels, held_out, most)
    return docs.select("doc_id", match(F.col("text")).alias("matches")).withColumn("score", score(F.col("matches")))
