"""Packed pieces against the tokenizer's own ids."""

import os

import numpy as np
from tokenizers import Tokenizer

from tradeledger.llm.packing import WordEncoder, hilbert_keys, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with characters that tokenizers treat in special ways.
TEXTS = [None, "", " \n\t", "It's a TEST, isn't it?", "é é ﬁ İstanbul ΣΑΣ 日本語 😀👍🏽 a b   x",
         "<|endoftext|> <|startoftext|>x <|end", "1234 5.6%% a\x0bb\x0cc ​‍", "word " * 9000, "It's a TEST, isn't it?"]


def test_every_id_is_packed_once_without_padding(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "no id")], "doc_id long, text string")
    pieces = pack_documents(docs, PATH, end=2, length=256).collect()
    tokenizer = Tokenizer.from_file(PATH)
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert all(p.doc_tokens == len(ids) for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())


def test_no_documents_give_no_pieces(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH, end=2).count() == 0


def test_word_cache_may_overflow(monkeypatch):
    monkeypatch.setattr("tradeledger.llm.packing.CACHED_WORDS", 3)
    encode = WordEncoder(open(PATH).read())
    tokenizer = Tokenizer.from_file(PATH)
    for text in ("one two three four", "five six one", "two two seven"):
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_hilbert_curve_visits_every_cell_in_steps_of_one():
    for axes in (2, 3):
        cells = np.stack(np.meshgrid(*[np.arange(8)] * axes), -1).reshape(-1, axes)
        keys = hilbert_keys(cells, 3)
        assert sorted(keys) == list(range(8 ** axes))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
