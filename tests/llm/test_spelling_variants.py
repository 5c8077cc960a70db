"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter
from zlib import crc32

from tradeledger.llm import spelling_variants
from tradeledger.llm.spelling_variants import count_words, group_variants, near_words


def differ_by_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def made_up_words(letters, n):
    rng = random.Random(5)
    words = {"".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(n)}
    return sorted(words | {"a" * k for k in range(5, 12)} | {"é" * 6, "é" * 7, "x", "ßbc"})


def test_near_words_equal_all_pairs(spark, monkeypatch):
    words = made_up_words("abé", 400)
    vocabulary = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n bigint")
    expected = sorted((a, b, words.index(b) + 1) for a in words for b in words if differ_by_one(a, b))
    assert len(expected) > 500
    assert sorted(map(tuple, near_words(vocabulary).collect())) == expected
    monkeypatch.setattr(spelling_variants, "MAX_SHARED", 20)  # split the common halves
    assert sorted(map(tuple, near_words(vocabulary).collect())) == expected


def test_forms_and_roots(spark):
    # "colour" leads to "color", and that to "colar"; equal counts go to the smaller word.
    counts = {"colour": 3, "color": 6, "colar": 12, "house": 5, "houses": 10, "housed": 10, "zebra": 4}
    found = group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert {r.word: tuple(r)[1:] for r in found.collect()} == {
        "colour": ("color", "colar", 3, 1, 6), "color": ("colar", "colar", 6, 2, 12),
        "colar": (None, "colar", 12, 1, None), "house": ("housed", "housed", 5, 2, 10),
        "houses": (None, "houses", 10, 2, None), "housed": (None, "housed", 10, 2, None),
        "zebra": (None, "zebra", 4, 0, None)}


def test_word_counts(spark):
    texts = [(i, "Straße HOUSE house,hous3 Über-ÜBER naïve×tion " * (i % 4), "x") for i in range(300)]
    texts += [(900, None, "x"), (901, "", "x"), (None, "letters letters letters", "x"), (None, "letters", "x")]
    expected = Counter()
    for doc_id, text, _ in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{doc_id}:{run}".encode())
            expected[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    found = count_words(spark.createDataFrame(texts, "doc_id bigint, text string, n string"))
    assert dict(map(tuple, found.collect())) == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}


def test_empty_vocabulary(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    assert group_variants(count_words(documents)).collect() == []
