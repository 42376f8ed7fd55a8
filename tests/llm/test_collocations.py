"""Phrase mining against a plain count of all phrases."""

import collections
import random
import re

import pytest

from fundspark.llm import collocations


def plain_collocations(rows, least, max_words, percent=100):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        listed = []
        for phrase, a in found.items():
            longer = max((n for p, n in found.items() if len(p) > len(phrase) and n >= least and
                          any(p[i:i + len(phrase)] == phrase for i in range(len(p)))), default=0)
            if len(phrase) < 2 or a < least or longer and 100 * longer >= percent * a:
                continue
            cuts = [(1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            listed.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(listed), 1)]
    return sorted(out)


#: Made-up texts with null and empty values, and characters that only look like white space or separators.
ODD = [(1, None, "en", None), (2, "", "en", None), (3, "a b a b a b a b", None, None), (4, "A\tB  a b\x1ca b c. a b", None, None),
       (5, ".. ,a b\n\nc d;", "en", None), (6, "Éa éA x\U0001F600 y " * 9, "fr", None), (7, "x " * 40, "xx", None)]


@pytest.mark.parametrize("percent", [100, 60])
def test_collocations_equal_plain_count(docs, percent):
    rng = random.Random(4)
    phrases = ["of the", "New York city hall", "b c d e f g", "the", "a", "b", "c", "d", "q, r", "New York", "z\nz"]
    rows = ODD + [(10 + i, " ".join(rng.choices(phrases, k=rng.randint(0, 30))), rng.choice(["en", "fr", None]), None)
                  for i in range(120)]
    got = collocations.collocations(docs(rows), least=5, top=None, subsumed_percent=percent).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 5, 5, percent)


def test_top_list_extra_columns_and_empty_tables(spark, docs):
    rows = spark.createDataFrame([("en", "red car blue car red car red car blue car", "x")] * 3, "lang string, text string, phrase string")
    got = collocations.collocations(rows.selectExpr("*", "1 as prefix", "2 as n"), least=3, top=1).collect()
    assert len(got) == 1 and got[0]["rank"] == 1
    assert collocations.collocations(docs([])).count() == 0


def test_counts_beyond_64_bits(spark):
    big = 10 ** 13
    row = spark.sql(f"select {big}L as a, {big * 9}L as n, {big * 3}L as l, {big * 2}L as r")
    assert row.selectExpr(f"{collocations.SCORE} as score").first()[0] == 1000 * big * big * 9 // (big * 3 * big * 2)
