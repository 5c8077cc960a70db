"""Personal data: patterns against plain expressions, and a tagger fitted to small rows.

All addresses, numbers and texts are made up for the test.
"""

import random
import re

import numpy as np
import pytest

from tradeledger.llm.personal_data import KINDS, digest, find_personal_data, labelled_spans, pattern_spans, train_tagger
from tradeledger.llm.sequence_tagger import SequenceTagger


def luhn(text):
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def plain_spans(text):
    def size(s):
        return len(re.sub("[^0-9]", "", s))

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= size(s) <= 19 and luhn(s)),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= size(s) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (pattern, keep) in enumerate(rules)
                  for m in re.finditer(pattern, text) if keep(m[0]))


def test_patterns_equal_plain_expressions():
    rng = random.Random(1)
    parts = ["a@b.co", "x_a@b", "@", ".", "-", " ", "+", "1", "25", "300", "10.0.0.1", "4111 1111 1111 1111", "é",
             "+1 (212) 555-0187", "(", "c.d", "0000", "_b@c.org", "007.1.2.3"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(4000)]
    assert sum(len(plain_spans(t)) for t in texts) > 3000
    for text in texts:
        assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    assert pattern_spans("a" * 10**6 + " " + "1" * 10**6 + "@" * 10**5 + "+" * 10**5) == []


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    tagger = SequenceTagger(3)
    codes, labels = rng.integers(0, 128, (6, 4)), rng.integers(0, 3, (6, 4))
    _, grads = tagger.gradients(codes, labels)
    for name, grad in grads.items():
        at, step = np.unravel_index(np.abs(grad).argmax(), grad.shape), 0.02
        losses = []
        for sign in (1, -2):
            tagger.w[name][at] += sign * step
            losses.append(tagger.gradients(codes, labels)[0])
        tagger.w[name][at] += step
        assert (losses[0] - losses[1]) / (2 * step) == pytest.approx(grad[at], rel=0.02, abs=1e-4)


def made_up_texts():
    rng = random.Random(2)
    words = "the quick market report says that prices rose again while nobody asked why".split()
    for i in range(300):
        email = f"{rng.choice(words)}.{i}@{rng.choice(words)}.com"
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        address = ".".join(str(rng.randint(1, 255)) for _ in range(4))
        yield " ".join([*rng.choices(words, k=9), (email, phone, address)[i % 3], *rng.choices(words, k=9), str(i)])


def test_tagger_adds_rewritten_data_and_keeps_patterns(spark):
    schema = "doc_id bigint, text string, base int, lang string"
    texts = [*made_up_texts(), None, "", "no data in the market report",
             "please write to market.report (at) prices.com again", "the server 10.20.30[.]40 rose again"]
    documents = spark.createDataFrame([(i, t, 0, None) for i, t in enumerate(texts)], schema)
    tagger = train_tagger(labelled_spans(documents))
    found = {r.doc_id: r for r in digest(find_personal_data(documents, tagger)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        base = [f"{KINDS[k]}:{a}:{b}" for a, k, b in pattern_spans(text or "")]
        assert set(base) <= set(found[i].spans.split(","))
    exact = sum(len(found[i].spans.split(",")) == 1 for i in range(300))
    assert exact >= 294  # hardly anything is added to ordinary texts
    assert [found[i].spans for i in (300, 301, 302)] == ["", "", ""]
    assert "email:" in found[303].spans and found[304].spans.startswith("ip:11:")


def test_digest_counts_spans_by_kind(spark):
    text = ("+1 (212) 555-0187 then +1 (212) 555-0188, a@b.co c@d.org e@f.net, 10.0.0.1, "
            "4111 1111 1111 1111 and 4111-1111-1111-1111")
    documents = spark.createDataFrame([(1, text), (2, "c@d.org"), (3, "10.0.0.1 a@b.co"), (4, None)], "doc_id bigint, text string")
    found = digest(find_personal_data(documents, None)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [(3, 1, 2, 2), (1, 0, 0, 0), (1, 1, 0, 0), (0, 0, 0, 0)]


def test_very_long_numbers_are_read():
    zeros = "0" * 5000
    assert pattern_spans(f"{zeros}1.2.3.{zeros}4") == [(0, 1, 10007)]


def test_without_labels_or_rows_nothing_is_added(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert train_tagger(labelled_spans(empty)) is None
    assert digest(find_personal_data(empty, None)).collect() == []
