"""Token alignment against a plain token-by-token version that encodes whole texts."""

import collections
import os
import random

import numpy as np
import pytest

from fundspark.llm import alignment

#: Made-up texts with white space, letters and signs that tokenizers could join or spell in unexpected ways.
TEXTS = [None, "", " ", "   ", "\n", "word", "The cat sat.\nThe  cat sat.\n\n  It's 12,345 o'clock!", " lead and trail  ",
         "<|endoftext|> <s> </s> <0x0A> ▁mark ▁", "café au lait   x y 　z\u0085   a", "\U0001F600 漢字 İI é ﬁn",
         "tab\there \r\n\x0b\x0c\x1c end\x00 ", "a" * 400, "word", "don't DON'T we'll\n 's 're", "\n\n \n x \n\n"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]


def plain_alignment(text, whole, pieces, a, b):
    """(ids a, ids b, groups, links) of one text, from encodings of the whole text."""
    if not text:
        return [], [], [], []
    ids = whole.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    sides = [[(i, tokens.spelled[i].as_py()) for i in found] for found, tokens in zip(ids, (a, b))]
    if any(b"".join(s for _, s in side) != (" " + text).encode() for side in sides):
        return [], [], [], []
    spans = []
    for side in sides:
        at, found = 0, []
        for i, spelled in side:
            found.append((i, at, at + len(spelled)))
            at += len(spelled)
        spans.append(found)
    links = [(i, j) for i, p, q in spans[0] for j, r, s in spans[1] if p < s and r < q]
    cuts = sorted({q for _, _, q in spans[0]} & {q for _, _, q in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, q in side if low < q <= high) for side in spans)
              for low, high in zip([0, *cuts], cuts)]
    return *ids, groups, links


def test_alignment_equals_plain_version(docs, paths):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(paths[0])
    whole.encode_special_tokens = True
    a, b = alignment.tokenizers(*paths)
    rng = random.Random(7)
    parts = [*"  \n\t.,'<>|_▁é  ß漢", "the", "The", "ing", "12", "'s", "\r\n"]
    rows = list(enumerate(TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)]))
    want = {i: plain_alignment(text, whole, b.model, a, b) for i, text in rows}
    counts = collections.Counter(link for *_, links in want.values() for link in links)
    best = collections.defaultdict(int)
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    table = alignment.with_link_counts(alignment.aligned_tokens(docs(rows), *paths), len(b.spelled))
    got = {r["doc_id"]: r for r in table.collect()}
    assert set(got) == set(want)
    for i, (ids_a, ids_b, groups, links) in want.items():
        r = got[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(ids_a), len(ids_b), len(groups), len(links)), rows[i]
        assert r["groups"] == ";".join(groups)
        assert r["count_sum"] == sum(counts[link] for link in links)
        assert r["n_best"] == sum(counts[link] == best[link[1]] for link in links)


def test_shared_ends_equal_intersection():
    rng = np.random.default_rng(2)
    for size in [*range(1, 40), 3000]:
        a, b = (np.unique(np.append(rng.integers(0, 4 * size, size), 4 * size)) for _ in range(2))
        assert a[alignment.shared_ends(a, b)].tolist() == sorted(set(a) & set(b))
    assert len(alignment.shared_ends(np.empty(0, int), np.empty(0, int))) == 0


def test_repeated_rows_extra_columns_and_empty_tables(spark, docs, paths):
    rows = spark.createDataFrame([(1, "one text", "x"), (1, "one text", "x"), (None, "other", "y")],
                                 "doc_id long, text string, links string").selectExpr("*", "1 as row", "'n' as groups")
    got = alignment.with_link_counts(alignment.aligned_tokens(rows, *paths), 32000).collect()
    assert sorted(str(r["doc_id"]) for r in got) == ["1", "1", "None"]
    assert len({tuple(r) for r in got}) == 2
    assert alignment.with_link_counts(alignment.aligned_tokens(docs([]), *paths), 32000).count() == 0
