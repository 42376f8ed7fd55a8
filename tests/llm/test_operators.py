"""Text operators on small made-up texts, against brute force, exact round trips or known answers."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundspark.llm import chat, language, line_windows, mixing, near_duplicates, neighbours, packing, quality, toxicity

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (5, "word"), (6, "<\\turn </turn> \U0001F600 é " * 3)]

#: Words whose parts a tokenizer could join or part in unexpected ways.
SPELLINGS = ["A.", "<|endoftext|> x.", "<|ENDOFTEXT|>.", "it's. DON'T!!", "E\u0301. \u00c9.", "\u0130stanbul. \u03a3\u0391\u03a3. \u00df!",
             "12a. a1. ...", "\u6f22\u5b57\u3002ok.", "'s 're.'s ab'S.", "x<|. y|>.", "a\u00a0b. c\u2003d,"]


def made_up_text(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def bag_similarity(a, b):
    one, two = (collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split()))
    return sum((one & two).values()) / sum((one | two).values())


def test_near_duplicate_classes_equal_brute_force(docs):
    rng = random.Random(3)
    rows = list(ODD)
    for group in range(6):
        base = made_up_text(rng, 150).split()
        for copy in range(5):
            words = list(base)
            for at in rng.sample(range(len(words)), copy):
                words[at] = "new" + str(rng.random())
            rows.append((100 * group + copy + 10, " ".join(words)))
    rows.append((999, "again " * 300))
    rows.append((1000, "again " * 310))
    texts = {i: t for i, t in rows if t and t.strip()}
    root = {i: i for i, _ in rows}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in texts:
        for b in texts:
            if a < b and bag_similarity(texts[a], texts[b]) >= 0.8:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = near_duplicates.near_duplicate_classes(docs(rows)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: find(i) for i, _ in rows}
    assert near_duplicates.near_duplicate_classes(docs([])).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 2 ** 63, 60).astype(np.uint64)
    one, two = rng.integers(1, 9, 60), rng.integers(1, 9, 60)
    points = near_duplicates.bag_signatures(np.concatenate([words, words]), np.repeat([0, 1], 60),
                                            np.concatenate([one, two]), 2, slots=4000)
    want = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert (points[0] == points[1]).mean() == pytest.approx(want, abs=0.04)


def test_quality_counts_equal_brute_force(docs):
    rng = random.Random(5)
    rows = ODD + [(10 + i, "\n".join(made_up_text(rng, rng.randint(1, 12), "ab") for _ in range(9))) for i in range(20)]
    for r in quality.quality(docs(rows)).collect():
        text = dict(rows)[r["doc_id"]] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality.quality(docs([])).count() == 0


def test_language_follows_text_then_declaration_and_host(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, 30, "abcd" if i % 2 else "wxyz"), "aa" if i % 2 else "zz") for i in range(60)]
    model = language.fit_text_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    record = "doc_id long, text string, host string, suffix string, declared string"
    asked = [(i, t, f"{lang}.example", "org", lang) for i, t, lang in rows] + [
        (100, "wzyx xyzw", "aa.example", "org", None), (101, None, "zz.example", None, "aa"), (102, "", None, None, None)]
    got = {r["doc_id"]: (r["language"], r["kept"]) for r in language.identify(spark.createDataFrame(asked, record), model).collect()}
    assert all(got[i] == (lang, True) for i, _, lang in rows)
    assert got[100] == ("zz", True) and not got[101][1] and not got[102][1]


def test_chats_of_all_layouts_read_back(spark):
    turns = "array<struct<role:string,content:string>>"
    rows = spark.createDataFrame(
        [(1, [("user", "</turn> <\\turn"), ("assistant", "a\n")], None, None, None), (2, None, "do", "this", "done"),
         (3, None, "only", None, "out"), (4, None, None, None, None)],
        f"conv_id long, messages {turns}, instruction string, input string, output string")
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat.formatted_chats(rows)
           .select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {1: [("user", "</turn> <\\turn"), ("assistant", "a\n")],
                   2: [("user", "do\n\nthis"), ("assistant", "done")], 3: [("user", "only"), ("assistant", "out")]}
    # Made-up turns full of the template's own markers.
    hostile = ["<turn user>\n", "<\\\\/turn", "</turn>\n</turn>", "<", None]
    rows = spark.createDataFrame([(7, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hostile)],
                                 "conv_id long, turn long, role string, text string")
    chats = chat.formatted_chats(rows)
    assert [t["text"] for t in chats.select(chat.read_turns(F.col("formatted")).alias("t")).first()["t"]] == [
        t or "" for t in hostile]
    assert chat.chat_digests(chats).first()["loss_chars"] == len(hostile[1] + hostile[3])


def test_packing_keeps_every_token_once(docs, tokenizer):
    from tokenizers import Tokenizer
    plain, rng = Tokenizer.from_file(tokenizer), random.Random(4)
    rows = ODD + [(10 + i, made_up_text(rng, rng.choice([3, 200, 1500])) + "'s END.") for i in range(30)]
    rows += enumerate(SPELLINGS, 100)
    pieces = packing.packed_sequences(docs(rows).repartition(3), tokenizer).collect()
    for doc_id, text in rows:
        mine = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in mine), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], len(p["ids"]) // 4))
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        sizes.append(at)
    assert max(sizes) <= 2048 and sum(n < 2048 for n in sizes) == 1


def test_toxic_words_are_found_in_unseen_documents(spark, docs):
    rng = random.Random(6)
    def text(i):
        words = made_up_text(rng, 40).split()
        if i % 4 == 0:      # made-up insult with changing endings
            words[rng.randrange(40)] = "zorkum" + rng.choice("abcdefgh")
        return " ".join(words)
    rows = [(i, text(i)) for i in range(400)]
    labelled = docs(rows[:300]).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    got = {r["doc_id"]: r for r in toxicity.toxicity(docs(rows[300:] + [(900, None), (901, "")]), toxicity.fit_toxicity(labelled)).collect()}
    assert all((got[i]["score"] >= 0.3) == (i % 4 == 0) for i, _ in rows[300:])
    assert all(t[s["begin"]:s["end"]].startswith("zorkum") for i, t in rows[300:] for s in got[i]["spans"])
    assert got[900]["score"] < 0.3 and got[901]["score"] < 0.3


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(300, 12)).astype(np.float32)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (500, None), (501, [0.0] * 12), (502, [float("nan")] * 12), (503, [None] * 12), (504, [1.0])]
    got = collections.defaultdict(dict)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 25 == 0, 7).collect():
        got[r["query_id"]][r["rank"]] = r["vec_id"]
    exact = vectors.astype(float)
    for q in range(0, 300, 25):
        scores = np.einsum("j,kj->k", exact[q], exact)
        scores[q] = -np.inf
        assert [got[q][k + 1] for k in range(7)] == np.lexsort((np.arange(300), -scores))[:7].tolist()
    assert len(got) == 12


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(grid, bits=3)
    path = grid[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_repeated_passages_stay_once(docs):
    passage = "one two\nthree four\n\nfive six\nseven"
    rows = ODD + [(10, "start\n" + passage), (11, passage + "\nown end"), (12, "x\nx\nx\nx\nx"), (13, "one two\nthree four")]
    got = {r["doc_id"]: r["text"] for r in line_windows.without_repeated_passages(docs(rows)).collect()}
    assert got == dict(rows) | {11: "own end", 12: "x\nx\nx"}


def test_lines_stay_in_other_texts_of_the_same_id(docs):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (2, "own\nlines\nstay\nhere"), (None, "e\nf\ng"), (None, "e\nf\ng\nh")]
    got = line_windows.without_repeated_passages(docs(rows)).collect()
    texts = collections.Counter(r["text"] for r in got)
    assert texts["a\nb\nc"] == texts["d"] == texts["own\nlines\nstay\nhere"] == 1
    assert " ".join(texts).count("e\nf\ng") == 1 and len(got) == 5


def test_long_passages_repeat_however_lines_break(docs):
    rng = random.Random(5)
    own = iter(made_up_text(rng, 10000).split())

    def new(n):
        return [next(own) for _ in range(n)]
    long, short, parts = new(50), new(49), new(90)
    rows = ODD + [
        (10, " ".join(new(30) + long + new(3))), (11, "a\n" + "\n".join(long) + " b"), (12, "c " + "  ".join(long) + "\n\nd"),
        (13, " ".join(long)), (20, " ".join(short + new(9))), (21, " ".join(new(9) + short)),
        (30, " ".join(parts[:60] + new(5))), (31, " ".join(new(5) + parts)), (32, " ".join(["c"] + parts + ["d"])),
        (40, "again " * 300), (50, " ".join(["e"] + long[:20] + ["f"] + long[20:])), (None, " ".join(parts + ["g"])), (None, "h")]
    got = line_windows.without_repeated_passages(docs(rows)).collect()
    kept = {r["doc_id"]: r["text"] for r in got if r["doc_id"] is not None}
    rest = dict(rows) | {11: "a\nb", 12: "c\n\nd", 13: "", 40: " ".join(["again"] * 50)}
    assert len(got) == len(rows)
    assert {i: kept[i] for i in kept if i not in (30, 31, 32)} == {i: rest[i] for i in kept if i not in (30, 31, 32)}
    windows = collections.Counter(tuple(w[i:i + 50]) for r in got for w in [(r["text"] or "").split()] for i in range(len(w) - 49))
    assert max(windows.values()) == 1
    assert set(parts) <= {w for r in got for w in (r["text"] or "").split()}


def test_documents_without_id_pass_every_stage(spark, docs):
    rng = random.Random(9)
    rows = [(None if i < 3 else i, made_up_text(rng, 40, "abcd" if i % 2 else "wxyz"), "ab" if i % 2 else "wx", "s") for i in range(20)]
    table = docs(rows)
    texts = {r[1] for r in rows}
    known = corpus_pipeline.known_language(spark, table, "")
    assert {r["text"] for r in known.collect()} == texts
    assert {r["text"] for r in corpus_pipeline.distinct_documents(spark, table, "").collect()} == texts
    assert sorted(r["text"] for r in mixing.mixed_documents(table).collect()) == sorted(texts)


def test_mix_reaches_capped_targets(docs):
    rng = random.Random(8)
    rows = [(i, made_up_text(rng, rng.randint(0, 40)), None, s) for i, s in enumerate(["big"] * 90 + ["a"] * 5 + [None] * 9 + ["c"] * 9)]
    plan = mixing.mix_plan(docs(rows)).collect()
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in plan:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    left, free, want = sum(size.values()), dict(zip(["a", "big", "c", None], [1, 2, 3, 1])), {}
    while True:
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in share if share[s] > 3 * size[s]]
        if not over:
            break
        for s in over:
            want[s], left = 3 * size[s], left - 3 * size[s]
            free.pop(s)
    assert target == pytest.approx(want | share)
    assert all(taken[s] == round(target[s]) for s in size)
    mixed = mixing.mixed_documents(docs(rows))
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())
    assert sorted(map(tuple, mixing.mix_plan(docs(rows)).collect()), key=str) == sorted(map(tuple, plan), key=str)


def test_source_without_words_gets_nothing(docs):
    rows = [(1, "one two three", "en", "a"), (2, None, "en", "b"), (3, "  ", "en", "b")]
    got = {r["doc_id"]: (r["source_size"], r["taken"]) for r in mixing.mix_plan(docs(rows)).collect()}
    assert got == {1: (3, 3), 2: (0, 0), 3: (0, 0)}
    assert [r["doc_id"] for r in mixing.mixed_documents(docs(rows)).collect()] == [1]


def test_labelled_texts_pass_over_labels_without_text(spark, docs):
    table = docs([(i, None if i % 3 == 0 else f"text {i}") for i in range(60)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    got = toxicity.labelled_texts(table, labels, toxic_rows=5, clean_rows=100).collect()
    assert sum(r["toxic"] for r in got) == 5
    assert {r["doc_id"] for r in got if not r["toxic"]} == {i for i in range(0, 60, 2) if i % 3}
