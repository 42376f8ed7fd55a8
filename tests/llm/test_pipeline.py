"""The whole pipeline and its stages on small made-up tables, with odd ids and column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundspark.llm import line_windows, mixing
from fundspark.llm.store import BATCH_SETTING, keyed, small_batches

ODD_NAMES = ("row", "digest", "bucket", "found_id", "found_digest", "repeated", "copies", "part", "copy", "doc", "carried", "with space.dot")


def made_up_text(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


@pytest.fixture
def odd_columns(docs):
    def build(rows):
        return docs(rows).withColumns({name: F.concat(F.lit(f"{name} "), F.col("text")) for name in ODD_NAMES})
    return build


def test_other_columns_may_have_any_name(spark, odd_columns):
    rng = random.Random(4)
    shared, lines = made_up_text(rng, 60), "\n".join(made_up_text(rng, 3) for _ in range(4))
    rows = [(1, shared + " x", "l", "s"), (2, "y " + shared, "l", "s"), (3, lines, "l", "s"), (4, "z\n" + lines, "l", "s")]
    table = odd_columns(rows)
    cleaned = line_windows.without_repeated_passages(table)
    assert cleaned.columns == [*table.columns, "removed_lines", "removed_words"]
    cleaned = {r["doc_id"]: r for r in cleaned.collect()}
    assert [cleaned[i]["text"] for i in (1, 2, 3, 4)] == [rows[0][1], "y", rows[2][1], "z"]
    distinct = corpus_pipeline.distinct_documents(spark, table, "").collect()
    assert [r["doc_id"] for r in distinct if r["doc_id"] in (1, 2)] == [1]
    texts = {i: text for i, text, *_ in rows}
    for found in (cleaned.values(), mixing.mixed_documents(table).collect(), distinct):
        assert all(r[name] == f"{name} {texts[r['doc_id']]}" for r in found for name in ODD_NAMES)


def test_rows_that_share_an_id_stay_apart(spark, docs):
    rng = random.Random(5)
    one, two, three = (made_up_text(rng, 40) for _ in range(3))
    table = docs([(7, one, "l", "s"), (7, two, "l", "s"), (7, two, "l", "s"), (8, three, "l", "s"), (None, one + " a", "l", "s")])
    numbers = keyed(table).select("row", "doc.doc_id").collect()
    assert len({r["row"] for r in numbers}) == 5
    assert sorted(r["doc_id"] for r in numbers if r["doc_id"] > 0) == [7, 7, 7, 8]
    left = [r["text"] for r in corpus_pipeline.distinct_documents(spark, table, "").collect()]
    assert len(left) == 3 and {two, three} < set(left)
    mixed = mixing.mixed_documents(table)
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == 5 * 40 + 1


def test_batches_are_bounded_only_for_a_while(spark):
    before = spark.conf.get(BATCH_SETTING)
    with pytest.raises(KeyError), small_batches(spark):
        assert int(spark.conf.get(BATCH_SETTING)) <= 8_000_000
        raise KeyError
    assert spark.conf.get(BATCH_SETTING) == before


def test_pipeline_packs_what_every_stage_keeps(spark, tmp_path, tokenizer, monkeypatch):
    """Clean texts arrive whole; copies and repeated passages arrive once, unknown languages never."""
    monkeypatch.setattr(corpus_pipeline, "default_tokenizer", lambda: tokenizer)
    rng = random.Random(6)
    passage = made_up_text(rng, 60, "abcd")
    clean = [(i, made_up_text(rng, 50, "abcd" if i % 2 else "wxyz"), "ab" if i % 2 else "wx", "s") for i in range(1, 41)]
    rows = [*clean, (50, clean[0][1], "ab", "s"), (51, made_up_text(rng, 30, "abcd") + " " + passage, "ab", "s"),
            (52, made_up_text(rng, 30, "abcd") + " " + passage, "ab", "s"), (53, "1 2 3", None, "s"), (54, None, None, "s"), (55, "", None, None)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
     .write.parquet(str(tmp_path / "documents.parquet")))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == {*range(1, 41), 51, 52}
    tokens = {r["doc_id"]: r["doc_tokens"] for r in pieces}
    assert tokens[52] < tokens[51]
