"""Finding credentials in texts with fixed patterns and character Markov models.

Three patterns catch credentials with a known shape: a value assigned to a
telling name, an access key id, a long hexadecimal run. For all other strings,
two first-order Markov models of characters, one of random strings and one of
ordinary identifiers, are trained from labelled samples. A string whose
log-likelihood ratio per character exceeds a threshold is reported as random.

Everything runs as Spark expressions. A model is a table of at most 67 * 67
character pairs; it is collected and becomes one literal array.

Spans count code points, end exclusive. Defined results: a NULL text has no
spans; patterns match from the left without overlapping, each on its own; spans
of the models never overlap those of the patterns; with no sample of either
class all pairs score alike, and no span is added.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
KINDS = ("assign", "access", "hex", "random")
# A run long enough to be a credential, with a digit and a letter in it.
STRING = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"(?<![\p{L}0-9_])[A-Za-z_]{14,}(?![\p{L}0-9_])"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
THRESHOLD = 0.5
# Weight of the share in all samples against the share after one character.
PRIOR = 20.0


def _spans(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """Spans of the matches of ``pattern``, as structs of start, kind and end.

    The text between the matches gives their places. ``keep`` says for each
    match whether it counts; the work is done only for texts with a match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.struct(
        F.length(g).alias("gap"), F.length(m).alias("size")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(spans: Column, step: Column) -> Column:
        start = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0)) + step.gap
        return F.concat(spans, F.array(F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), (start + step.size).alias("end"))))

    spans = F.aggregate(steps, none, add)
    if keep is not None:
        spans = F.transform(F.filter(F.arrays_zip(spans.alias("span"), keep.alias("keep")), lambda x: x.keep),
                            lambda x: x.span)
    return F.when(text.rlike(pattern), spans).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """Spans of the three fixed patterns."""
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    return F.concat(_spans(text, ASSIGN, 0, F.transform(values, lambda v: F.length(v) >= 6)),
                    _spans(text, ACCESS.replace("+", "{16,}"), 1), _spans(text, HEX.replace("+", "{24,}"), 2))


def labelled_samples(documents: DataFrame) -> DataFrame:
    """Samples (``sample``, ``is_random``) that the corpus labels itself.

    Values found by the patterns are random strings, long runs of letters
    are ordinary identifiers.
    """
    text = F.col("text")
    values = F.when(text.rlike(ASSIGN), F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)))
    keys = F.when(text.rlike("AKIA"), F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)))
    none = F.array().cast("array<string>")
    random = documents.select(
        F.explode(F.concat(F.coalesce(values, none), F.coalesce(keys, none))).alias("sample"),
        F.lit(True).alias("is_random")).filter("length(sample) >= 16 and sample rlike '[0-9]'")
    plain = documents.select(F.explode(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0))).alias("sample"),
                             F.lit(False).alias("is_random"))
    return random.union(plain)


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of every pair of characters of ``ALPHABET``.

    A model's chance of a character after another blends its share after that
    character with its share in all samples, and then with an even share: a
    random string may hold any character, an identifier rarely does.
    """
    place = F.sequence(F.lit(1), F.length("sample") - 1)
    pairs = (samples.filter("length(sample) > 1")
             .select("is_random", F.explode(F.transform(place, lambda i: F.substring("sample", i, F.lit(2))))
                     .alias("pair"))
             .filter(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
             .groupBy("is_random", "pair").agg(F.count("*").alias("n")))
    counts = {(r.is_random, r.pair): r.n for r in pairs.collect()}
    if len({label for label, _ in counts}) < 2:
        return [0.0] * len(ALPHABET) ** 2
    chance = {}
    for label, even in ((True, 0.5), (False, 0.02)):
        after = {b: sum(counts.get((label, a + b), 0) for a in ALPHABET) for b in ALPHABET}
        total = sum(after.values())
        for a in ALPHABET:
            seen = sum(counts.get((label, a + b), 0) for b in ALPHABET)
            for b in ALPHABET:
                share = (counts.get((label, a + b), 0) + PRIOR * after[b] / total) / (seen + PRIOR)
                chance[label, a + b] = (1 - even) * share + even / len(ALPHABET)
    return [log(chance[True, a + b] / chance[False, a + b]) for a in ALPHABET for b in ALPHABET]


def _random_spans(text: Column, model: list[float], threshold: float) -> Column:
    """Spans of strings that the random model explains better."""
    ratios = F.array(*[F.lit(round(v, 6)) for v in model])
    size = len(ALPHABET)

    def ratio(string: Column) -> Column:
        places = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))
        pairs = F.zip_with(F.slice(places, 1, F.length(string) - 1), F.slice(places, 2, F.length(string) - 1),
                           lambda a, b: F.element_at(ratios, (a - 1) * size + b))
        return F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x) / (F.length(string) - 1)

    strings = F.regexp_extract_all(text, F.lit(STRING), F.lit(0))
    return _spans(text, STRING, 3, F.transform(strings, lambda s: ratio(s) > threshold))


def find_secrets(documents: DataFrame, model: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Whole rows of ``documents`` as ``row``, with ``base`` and ``spans``.

    ``base`` are the spans of the patterns, ``spans`` also those of the models;
    both are sorted by start, then kind.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select(F.struct("*").alias("row"), F.array_sort(pattern_spans(text)).alias("base"),
                             _random_spans(text, model, threshold).alias("random"))
    added = F.filter("random", lambda r: ~F.exists("base", lambda b: (b.start < r.end) & (r.start < b.end)))
    return found.select("row", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def redact(found: DataFrame, mark: str = "<secret>") -> DataFrame:
    """The documents with every span replaced by ``mark``; all other text stays."""
    text, columns = F.col("row.text"), found.schema["row"].dataType.names

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        return F.struct(F.concat(state.done, gap, F.when(span.start >= state.at, F.lit(mark)).otherwise(""))
                        .alias("done"), F.greatest(state.at, span.end).alias("at"))

    state = F.aggregate("spans", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")), step,
                        lambda s: F.concat(s.done, F.substring(text, s.at + 1, F.length(text))))
    clean = F.when(F.size("spans") > 0, state).otherwise(text)
    return found.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns])


def digest(found: DataFrame) -> DataFrame:
    """Numbers of spans by kind, and the spans as text."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("row.doc_id", count(0), count(1), count(2), F.sha2(written("base"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
