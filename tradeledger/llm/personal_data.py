"""Finding personal data in texts with fixed patterns and a character tagger.

Four patterns catch email addresses, IP addresses, card numbers and phone numbers in
their usual form. People also write them otherwise: "ann at mail dot com", a phone
number without its plus sign. For these a tagger (a bidirectional LSTM with CRF
transitions) is trained from the spans that the patterns label in the corpus, each
also rewritten in such forms, and from numbers that are no personal data.

The tagger reads overlapping windows of 96 characters wherever a digit, an at-sign or
a written "at" or "dot" occurs; nothing else can hold one of the four kinds. A span
counts if some window holds it whole. Of spans that overlap, the longest stays, and
every added span must pass the same test of its digits or parts as the patterns'.

Spans count code points, end exclusive. Defined results: a NULL text has no spans;
patterns match from the left without overlapping, each on its own; spans of the
tagger never overlap those of the patterns; without labelled spans none is added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeledger.llm.common import Batches, bound_batches
from tradeledger.llm.sequence_tagger import SequenceTagger, encode

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Looking behind the first digit spares a search from the middle of a long number.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?<![0-9]{2})([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WRITTEN_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+\s?[\[(]?\s?(@|at)\s?[\])]?\s?"
                           r"[A-Za-z0-9-]+(\s?[\[(]?(\.|dot)[\])]?\s?[A-Za-z0-9-]+)+")
HINT = re.compile(r"[0-9@]|[\[(]at[\])]|\bdot\b")

WIDTH, STEP = 96, 48
# Documents searched for labelled spans, and windows of each kind to learn from.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_WINDOWS = 400
# Rewritten forms of each span, and harmless numbers in its place.
REWRITTEN = 4
# The tagger learns from batches of shorter windows.
TRAINING_WIDTH, TRAINING_STEPS = 64, 600
SPAN = "array<struct<start:int,kind:int,end:int>>"


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    return sum(map(int, "".join(str(2 * int(d)) if i % 2 else d for i, d in enumerate(reversed(digits))))) % 10 == 0


def is_valid(kind: int, text: str) -> bool:
    """Whether a span has the digits or parts that its kind needs."""
    digits = re.sub("[^0-9]", "", text)
    if kind == 0:
        return bool(WRITTEN_EMAIL.fullmatch(text))
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in parts))
    return 14 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the four patterns, sorted."""
    spans, at, free = [], text.find("@"), 0
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(LOCAL))
        host = HOST.match(text, at) if start < at else None
        if host:
            spans.append((start, 0, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return sorted(spans)


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and codes (windows, WIDTH) of all windows with a hint of personal data."""
    places = np.fromiter((m.start() for m in HINT.finditer(text)), np.int64)
    if not len(places):
        return places, np.empty((0, WIDTH), np.uint8)
    starts = np.unique(np.concatenate([places // STEP, places // STEP - 1])) * STEP
    codes = np.concatenate([np.full(STEP, 32, np.uint8), encode(text), np.full(WIDTH, 32, np.uint8)])
    return starts, np.lib.stride_tricks.sliding_window_view(codes, WIDTH)[starts + STEP]


def tagged_spans(texts: list[str], tagger: SequenceTagger) -> list[list[tuple[int, int, int]]]:
    """What the tagger finds in each text, without overlaps."""
    windows = [_windows(t) for t in texts]
    codes = np.concatenate([np.empty((0, WIDTH), np.uint8), *[w for _, w in windows]])
    found: list[set] = [set() for _ in texts]
    owner = np.repeat(np.arange(len(texts)), [len(s) for s, _ in windows])
    starts = np.concatenate([np.empty(0, np.int64), *[s for s, _ in windows]])
    for at in range(0, len(codes), 1024):
        labels = tagger.decode(codes[at:at + 1024].T).T
        window, place = np.nonzero(np.diff(labels, axis=1))
        # Between two changes of label lies a span that the window holds whole.
        for w, a, v, b in zip(window[:-1].tolist(), place[:-1].tolist(), window[1:].tolist(), place[1:].tolist()):
            if w == v and (kind := int(labels[w, b])):
                found[owner[at + w]].add((int(starts[at + w]) + a + 1, kind - 1, int(starts[at + w]) + b + 1))
    return [_longest(s) for s in found]


def _longest(spans: set[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of overlapping spans the longest, then the first."""
    kept: dict[int, list] = {}
    for span in sorted(spans, key=lambda s: (s[0] - s[2], s)):
        cells = range(span[0] // WIDTH - 1, span[2] // WIDTH + 1)
        if not any(o[0] < span[2] and span[0] < o[2] for c in cells for o in kept.get(c, ())):
            kept.setdefault(span[0] // WIDTH, []).append(span)
    return sorted(s for cell in kept.values() for s in cell)


def _label_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Labelled spans with the text around them; kind -1 marks a hint outside of all spans."""
    for batch in batches:
        rows = []
        for text in batch["text"].to_pylist():
            spans = pattern_spans(text or "")
            gaps = zip([0, *[s[2] for s in spans]], [*[s[0] for s in spans], len(text or "")])
            hint = next((m.start() for a, b in gaps if a < b and (m := HINT.search(text, a, b))), None)
            rows += [(k, text[max(a - WIDTH, 0):a], text[a:b], text[b:b + WIDTH]) for a, k, b in spans]
            if hint is not None:
                rows.append((-1, text[max(hint - WIDTH, 0):hint], text[hint], text[hint + 1:hint + 1 + WIDTH]))
        yield pa.RecordBatch.from_pylist([dict(zip(SAMPLE.names, r)) for r in rows], SAMPLE)


SAMPLE = pa.schema([("kind", pa.int32()), ("before", pa.string()), ("span", pa.string()), ("after", pa.string())])


def labelled_spans(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS, per_kind: int = SAMPLE_WINDOWS) -> DataFrame:
    """At most ``per_kind`` spans of each kind, from about ``sample`` documents.

    Documents are chosen by a hash of their text, spans by a hash of their surroundings.
    """
    bound_batches(documents.sparkSession)
    share = min(1.0, sample / max(documents.count(), 1))
    some = documents.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("text")
    chance = F.xxhash64("before", "span", "after")
    return (some.mapInArrow(_label_batches, "kind int, before string, span string, after string").distinct()
            .withColumn("rank", F.row_number().over(Window.partitionBy("kind").orderBy(chance, "before", "after")))
            .filter(F.col("rank") <= per_kind).drop("rank"))


def rewrite(kind: int, span: str, words: list[str], rng: np.random.Generator) -> str:
    """Data of the same kind in a form that the patterns miss; half the addresses are new ones from ``words``."""
    digits = re.sub("[^0-9]", "", span)
    if kind == 0:
        at, dot = rng.choice([(" at ", " dot "), ("(at)", "."), (" [at] ", "."), (" (at) ", " (dot) "), (" @ ", ".")])
        name, host = span.split("@")
        if words and rng.random() < 0.5:
            name = rng.choice([".", "_", "-", ""]).join(rng.choice(words, rng.integers(1, 3)))
            host = f"{rng.choice(words)}.{rng.choice(['com', 'org', 'net', 'edu', 'de', 'fr', 'es'])}"
        return name + at + host.replace(".", dot)
    if kind == 1:
        return span.replace(".", rng.choice(["[.]", " . ", "(.)", " dot "]))
    if kind == 2:
        return rng.choice([".", "/", "  ", "_"]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
    return str(rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"00{digits[:-10]} {a} {b} {c}"]))


def harmless_number(rng: np.random.Generator) -> str:
    """A number that is no personal data: a date, time, version, amount or plain count."""
    a, b, c = (int(x) for x in rng.integers(1, 60, 3))
    return str(rng.choice([
        f"{1970 + a}-{b % 12 + 1:02}-{c % 28 + 1:02}", f"{a % 24:02}:{b:02}:{c:02}", f"{a}.{b}.{c}", f"{a}.{b}", f"${a},{b:03}.{c:02}",
        str(rng.integers(10**int(rng.integers(1, 18)))), f"{rng.integers(2**60):x}", f"{a}-{b}", f"{a}%", f"@{a}"]))


def train_tagger(spans: DataFrame, steps: int = TRAINING_STEPS) -> SequenceTagger | None:
    """Fit the tagger to labelled spans (``kind, before, span, after``); None without any."""
    rng, codes, labels = np.random.default_rng(3), [], []

    def learn(kind: int, before: str, span: str, after: str) -> None:
        text = encode(f"{' ' * WIDTH}{before}{span}{after}{' ' * WIDTH}")
        start = WIDTH + len(before)
        marks = np.zeros(len(text), np.uint8)
        marks[start:start + len(span)] = kind + 1
        at = start - int(rng.integers(0, max(TRAINING_WIDTH - len(span), 1)))
        codes.append(text[at:at + TRAINING_WIDTH])
        labels.append(marks[at:at + TRAINING_WIDTH])

    rows = sorted(map(tuple, spans.collect()))
    if not any(r[0] >= 0 for r in rows):
        return None
    for kind, before, span, after in rows:
        learn(kind, before, span, after)
        words = re.findall("[A-Za-z]{2,10}", before + " " + after)
        for _ in range(REWRITTEN * (kind >= 0)):
            learn(kind, before, rewrite(kind, span, words, rng), after)
            learn(-1, before, harmless_number(rng), after)
    tagger = SequenceTagger(len(KINDS) + 1)
    tagger.fit(np.stack(codes, 1), np.stack(labels, 1), steps)
    return tagger


def find_personal_data(documents: DataFrame, tagger: SequenceTagger | None) -> DataFrame:
    """The columns of ``documents`` but the text, with ``base`` and ``spans``.

    ``base`` are the spans of the patterns, ``spans`` also those of the tagger; both
    are sorted by start, then kind.
    """
    bound_batches(documents.sparkSession)
    rest = documents.drop("text", "base", "spans")
    names = rest.columns
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def column(spans: list) -> pa.Array:
        return pa.array([[dict(zip(("start", "kind", "end"), s)) for s in x] for x in spans], span)

    def find(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            base = [pattern_spans(t) for t in texts]
            tagged = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
            spans = [sorted(b + [s for s in more if is_valid(s[1], t[s[0]:s[2]])
                                 and not any(o[0] < s[2] and s[0] < o[2] for o in b)])
                     for t, b, more in zip(texts, base, tagged)]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], column(base), column(spans)],
                                             [*names, "base", "spans"])

    schema = StructType([*rest.schema, *StructType.fromDDL(f"base {SPAN}, spans {SPAN}")])
    return documents.select(*names, "text").mapInArrow(find, schema)


def digest(found: DataFrame) -> DataFrame:
    """Numbers of spans by kind, and the spans as text."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")

    def count(kind: int) -> Column:
        # Spark would pass an element's place as a second parameter, so the lambda has only one.
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
