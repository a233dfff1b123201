"""Corpus operators against brute force, on small invented documents with nulls, repeats and odd texts."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eurotally.llm import (chat_format, decontamination, exact_dedup, jaccard_join, language_model, mixing, quality,
                           sharding, toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, mix string, shard int"


def invented(seed: int = 3) -> list[tuple]:
    """Documents of made-up words: copies, near copies, empty, blank, null and one very long text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeö", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(40)]
    for text in texts[:12]:
        changed = text.split()
        changed[rng.randrange(len(changed))] = "other"
        texts += [text.upper() if text.isascii() else text, " ".join(changed)]
    texts += ["", None, " \n\t", "One", "one", "É é", " ".join(rng.choices(words, k=30_000))]
    rows = [(i, t, "en", rng.choice(["a", "b", "c", None]), "x", 1) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(3).cache()


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[(row.text or "").encode().lower()].append(row.doc_id)
    found = exact_dedup.exact_duplicates(docs, capacity=5).collect()
    assert len(found) == docs.count() and sum(r.kept for r in found) == len(groups)
    by_digest = {hashlib.sha256(text).hexdigest(): ids for text, ids in groups.items()}
    for row in found:
        ids = by_digest[row.text_sha256]
        assert row.group_size == len(ids) and row.keep_id == max((i for i in ids if i is not None), default=None)


def test_index_splits_full_buckets_and_chains_collisions(spark):
    # Made-up keys: half of them share their first three bits, and under one key lie two texts.
    keys = [(i << 58) - (1 << 63) for i in range(0, 64, 4)] + [(1 << 60) + i * (1 << 55) for i in range(16)]
    rows = [(i, bytes([i]), 1, key, i) for i, key in enumerate(keys)] + [(90, b"x", 1, keys[0], 90), (91, b"x", 1, keys[0], 91)]
    entries = spark.createDataFrame(rows, "doc_id long, digest binary, bytes int, key long, row long")
    index = exact_dedup.build_index(exact_dedup.in_buckets(entries, capacity=4)).collect()
    held = defaultdict(set)
    for row in index:
        held[row.bucket].add(row.key)
    assert len(index) == 33 and max(map(len, held.values())) <= 4 and len(held) > 8
    assert [(r.chain, r.keep_id, r.group_size) for r in sorted(index, key=lambda r: r.chain) if r.key == keys[0]] == [(0, 0, 1), (1, 91, 2)]


def test_similar_groups_match_all_pairs(docs):
    rows = {r.doc_id: words(r.text) for r in docs.where("doc_id is not null").collect()}
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set() for i, w in rows.items()}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    for row in jaccard_join.similar_groups(docs).where("doc_id is not null").collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), root[row.doc_id])


def test_mix_meets_targets(docs):
    plan = mixing.plan(docs)
    assert plan.columns == ["doc_id", "text", "lang", "source", "shard", "mix"]
    rows = plan.select("source", "text", "mix.*").collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for row in rows:
        assert row.size == len(words(row.text)) and len(row.shards) <= 3
        sizes[row.source] += row.size
        taken[row.source] += row.size * len(row.shards)
        targets[row.source] = row.target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    small = [s for s in sizes if sizes[s] < 20_000]
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 and abs(taken[s] - targets[s]) <= 90 for s in small)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.plan(docs).select("source", "text", "mix.*").collect()))
    assert mixing.mix(docs).count() == sum(len(r.shards) for r in rows)


def test_shards_are_even_and_keep_copies_together(docs):
    rows = sharding.balanced_shards(docs, F.col("text"), shards=4).collect()
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row.slot)
    assert len(rows) == docs.count() and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    copies = defaultdict(set)
    for row in rows:
        copies[row.text].add(row.shard)
    assert all(len(found) == 1 for text, found in copies.items() if text is not None)


def test_language_model_sums_to_one_and_counts_words(spark, docs):
    scored = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 7 != 2).collect()}
    rows = {r.doc_id: r for r in docs.collect()}
    seen = Counter(w for r in docs.where("doc_id % 7 != 2").collect() for w in [*words(r.text), None])
    total = sum(seen.values())
    for i, row in rows.items():
        tokens = [*words(row.text), None]
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens)
        assert (scored[i].n_tokens, scored[i].train_tokens) == (len(tokens), total)
        assert scored[i].n_known == sum(seen[t] > 0 for t in tokens) and scored[i].base_score == pytest.approx(base)
    # After "a" every known word, the end and one unknown word share all probability.
    train = spark.createDataFrame([(0, "a b a c a b"), (1, "b a a"), (2, "c")], "doc_id long, text string")
    model = language_model.train(train.select(F.col("text").cast("binary").alias("text")))
    before, after, _ = language_model.events(language_model.WordHasher(), [b"a a", b"a b", b"a c", b"a", b"a new"])
    chances = 10 ** model.score(before, after)[0]
    assert chances[[1, 4, 7, 10, 12]].sum() == pytest.approx(1.0)


def test_benchmark_questions_are_found_with_other_values(spark):
    question = "Anna buys 3 apples and 4 pears at the old market while her brother waits outside for 20 minutes ."
    asked = "Before. Peter buys 7 apples and 9 pears at the old market while her brother waits outside for 45 minutes . After"
    mixed = asked.replace("9 pears", "7 pears")
    docs = spark.createDataFrame([(1, question), (2, asked), (3, mixed), (4, "apples and pears " * 20), (5, None), (6, "")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(9, question), (10, None), (11, "3 4 5"), (12, "while her brother waits outside")], "item_id long, text string")
    rows = decontamination.contaminated(docs, bench, width=20).collect()
    assert {r.doc_id for r in rows if r.item_id == 12} == {1, 2, 3}
    found = {r.doc_id: r for r in rows if r.item_id == 9}
    assert set(found) == {1, 2} and found[1].changed == 0 and found[2].changed > 0
    assert decontamination.contaminated(docs.limit(0), bench).count() == 0


def test_benchmark_questions_are_found_in_any_case(spark):
    question = "Every spring the old Miller carries flour to town . Then Élodie weighs each sack and writes down what she finds ."
    copies = [question, question.lower(), question.upper(), question.title()]
    docs = spark.createDataFrame([(i, f"so {text} end") for i, text in enumerate(copies)], "doc_id long, text string")
    for asked in copies:
        bench = spark.createDataFrame([(9, asked)], "item_id long, text string")
        rows = decontamination.contaminated(docs, bench).collect()
        assert {(r.doc_id, r.changed, r.first_word) for r in rows} == {(i, 0, 1) for i in range(4)}


def test_benchmark_questions_are_found_with_other_units_and_signs(spark):
    question = "{} walks {} in {} with a load of {} and pays {} for the ferry on the way back home ."
    asked = question.format("Anna", "5km", "30min", "20kg", "€5")
    others = [("Anna", "5 km", "30 min", "20 kg", "5 €"), ("Émile", "7km", "45min", "12kg", "£7"), ("Peter", "8 miles", "2 hours", "9lb", "$8")]
    docs = spark.createDataFrame([(i, "so " + question.format(*values)) for i, values in enumerate(others)], "doc_id long, text string")
    bench = spark.createDataFrame([(9, asked)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.contaminated(docs, bench, width=20).collect()}
    assert set(rows) == {0, 1, 2} and rows[0].changed == 0 and rows[1].changed > 0 and rows[1].first_word == 1
    templates = decontamination.Templates()
    for sign in (b"$5", b"5%", b"5"):
        assert any(codes.tolist() == [1] for _, codes, _ in templates.codings([sign]))


def test_values_correspond_over_whole_passages(spark):
    asked = "Anna buys 3 apples and 4 pears at the old market while her brother waits outside for 20 minutes ."
    texts = [asked, asked.replace("3", "8").replace("4", "9").replace("20", "45"), asked.replace("3", "7").replace("4", "7").replace("20", "7"),
             "first convert 5 km to miles . then rest", "first convert 6 km to miles . then rest", "word " * 30_000 + asked, asked]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, item_id long, windows long")
    bench = spark.createDataFrame([(1, asked), (2, "Convert 5 km to miles ."), (3, "3 4")], "item_id long, text string")
    rows = decontamination.contaminated(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, 1), (1, 1), (3, 2), (5, 1), (6, 1)}


def test_counts_beyond_32_bits(tmp_path):
    keys, _, (counts,) = language_model._add_up(np.array([5, 5, 9], np.uint64), np.array([3_000_000_000, 3_000_000_000, 1], np.uint64))
    assert counts.tolist() == [6_000_000_000, 1]
    assert language_model._unpack(language_model._pack(counts, 8), 8).tolist() == counts.tolist()
    parts = language_model._parts(keys, 3)
    for part in range(8):
        inside = slice(parts[part], parts[part + 1])
        language_model._save(str(tmp_path), f"pairs-{part}-keys", keys[inside])
        language_model._save(str(tmp_path), f"pairs-{part}-values", language_model.narrow(counts[inside]))
    model = language_model.PairModel(str(tmp_path), 3)
    assert model.lookup("pairs", np.array([9, 5, 7], np.uint64), 1)[:, 0].tolist() == [1, 6_000_000_000, 0]


def test_terms_are_found_beside_punctuation():
    known, kinds = toxicity.vocabulary({})
    for text in ("You are an idiot", "you are an idiot.", "You, idiot, go!", '"Idiot"!'):
        assert toxicity.match_texts(toxicity.WordHasher(), [text.encode()], known, kinds).sum() == 4.0, text
    assert toxicity.match_texts(toxicity.WordHasher(), [b"I will kill you.", b"kill time ...", b"...", b""], known, kinds).sum(axis=1).tolist() == [4, 0, 0, 0]


def test_pipeline_stages_keep_clean_rows_whole(spark, tmp_path):
    """Each stage against what it should keep, with odd rows and clashing column names."""
    import corpus_pipeline
    rng = random.Random(8)
    text = lambda: " ".join(rng.choices(["stone", "river", "cloud", "lamp", "field", "iron", "glass"], k=40))
    asked = "Which of the three grey towers beside the northern harbour was built before the great storm of spring"
    clean = [(i, text(), "s", 0.0) for i in range(40)]
    toxic = [(100 + i, f"{text()} You IDIOT, you worthless scum! {text()}", "s", 0.0) for i in range(10)]
    near = [(200 + i, t + " end", "s", 0.0) for i, t, *_ in clean[:8]]
    leaked = [(300, f"{text()} {asked} {text()}", "s", 0.0)]
    odd = [(None, text(), None, None), (400, None, None, None), (401, "", "s", None)]
    schema = "doc_id long, text string, source string, score double"
    spark.createDataFrame([(i, int(i >= 100)) for i in (*range(0, 40, 2), *range(100, 110, 2))], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, asked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, rows = spark.createDataFrame(clean + toxic + near + leaked + odd, schema), lambda df: sorted(map(str, df.collect()))
    expect = [clean + near + leaked + odd, clean + leaked + odd, clean + odd]
    for (_, stage), kept in zip(corpus_pipeline.STAGES, expect):
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
        assert rows(docs) == rows(spark.createDataFrame(kept, schema))
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    mixed = corpus_pipeline.stored(corpus_pipeline.mix_sources(spark, docs, str(tmp_path)), "test")
    assert mixed.columns == docs.columns and set(rows(mixed)) <= set(rows(docs)) and max(Counter(rows(mixed)).values()) <= 3
    placed = corpus_pipeline.shard(spark, mixed, str(tmp_path))
    assert rows(placed.drop("shard", "slot")) == rows(mixed) and placed.where("slot is null or shard is null").isEmpty()


def test_clauses_are_scored_in_context():
    match = lambda *symbols: dict(zip(toxicity.MATCHES, toxicity.match_clause(list(symbols), [1.0] * len(symbols))))
    assert match("insult")["insult"] == 1 and match("target", None, "insult")["directed"] == 1
    assert match("negation", "insult")["negated"] == 1 and match("report", None, "insult", "target")["reported"] == 1
    assert match("threat") == match(None) and match("threat", "target")["threat"] == 1


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_held_out_accuracy(spark, score, label):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["stone", "river", "cloud", "lamp"], k=30)), i % 2) for i in range(200)]
    rows = [(i, f"{t}. You {'IDIOT scum !!' * 3 if y else 'reader'} {t}", y) for i, t, y in rows]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], f"doc_id long, {label} int")
    found = {r.doc_id: r.score for r in score(docs, labels, F.col("doc_id") % 5 == 0).collect()}
    assert all((found[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0) and 0 <= found[None] <= 1
    assert score(docs, labels.limit(0), F.lit(False)).count() == 201


def test_insults_of_small_languages_are_learned(spark):
    # Made-up words: "grompf" is the insult of a common language, "zilka" that of a rare one.
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=7))
    text = lambda *insult: " ".join([*(word() for _ in range(12)), *insult, *(word() for _ in range(12))])
    rows = [(text("grompf"), 1) for _ in range(600)] + [(text(), 0) for _ in range(900)] + [(text("zilka"), 1) for _ in range(7)]
    # One toxic text stored often, each time with another end, says no more about its words than a single one.
    copied = text("grompf", "harmless")
    rows += [(f"{copied} {word()}", 1) for _ in range(20)]
    asked = len(rows)
    rows += [(text("zilka"), 1), (text("harmless"), 0)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels, F.col("doc_id") >= asked).where(F.col("doc_id") >= asked).collect()}
    assert found[asked].score >= 0.5 and sum(found[asked + 1].matches) == 0


def test_url_rules_and_judgement(spark):
    urls = ["http://A.Example.ORG/es/1?q", "https://example.org/en/12", "https://x.org/", "https://b.com/fr/2", "no url", None,
            "https://casino-bonus.example.net/en/4", "https://garden.example.net/en/4", "http://notexample.org/es/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge(pages, url_filter.labelled_urls(spark)).collect()}
    assert [rows[i].rule for i in range(9)] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", None, None, None, None, "org/"]
    assert [rows[i].verdict for i in (0, 1, 2, 3, 6, 7, 8)] == ["block", "block", "allow", "allow", "block", "allow", "allow"]
    assert (rows[0].host, rows[0].path, rows[5].host) == ("a.example.org", "/es/1", "")


def test_roles_are_repaired(spark):
    # Made-up chat turns with faults in the order of roles.
    turns = [(1, i, role, "t") for i, role in enumerate(["user", "user", "assistant", "assistant"])]
    turns += [(2, 0, "system", None), (2, 1, "assistant", "hi"), (3, 0, None, "a"), (None, None, "user", "x")]
    turns += [(5, 0, "user", "a <|assistant|> b"), (5, 1, "assistant", r"c <\|user|>")]
    turns += [(4, i, ("user", "assistant")[i % 2], "long") for i in range(700)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = chat_format.repair_roles(table).collect()
    assert len(rows) == len(turns)
    text = "".join(r.rendered for r in sorted((r for r in rows if r.conv_id == 1), key=lambda r: r.turn))
    assert text == "<|user|>\nt\nt\n<|assistant|>\nt\nt\n"
    assert [r.rendered for r in sorted((r for r in rows if r.conv_id == 5), key=lambda r: r.turn)] == [
        "<|user|>\na <\\|assistant|> b\n", "<|assistant|>\nc <\\\\|user|>\n"]
    assert [r.inserted for r in rows if r.conv_id == 2 and r.turn == 1] == ["user"]
    assert all(r.action == "keep" and r.message == r.turn for r in rows if r.conv_id == 4)


def test_short_texts_alone(spark):
    one = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    assert jaccard_join.similar_groups(one).first()["n_shingles"] == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(none).count() == 0 and jaccard_join.similar_groups(none).count() == 0
    assert mixing.mix(none).count() == 0 and sharding.balanced_shards(none, F.col("text")).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
