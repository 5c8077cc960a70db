"""The manifest against a plain tree built by hand."""

from hashlib import sha256
from zlib import crc32

import pytest

from tradeledger.llm.dataset_manifest import check_documents

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, size int, tree string"


def digest(texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row, text):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text))


def tree(leaves):
    """Top digest, and per leaf its siblings as (left, right), from below."""
    paths, nodes, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        up, over = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for i in range(len(run)):
                for m in members[at + i]:
                    paths[m].append(("".join(run[:i]), "".join(run[i + 1:])))
            up.append(digest(run))
            over.append([m for x in members[at:at + 16] for m in x])
        nodes, members = up, over
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        mine = sorted(((r[0] is not None, r[0] or 0, leaf(r, r[4])), r) for r in rows if r[1] == s)
        trees.append(([r for _, r in mine], *tree([k[2] for k, _ in mine])))
    root, above = tree([t[1] for t in trees])
    for (mine, subroot, paths), up in zip(trees, above):
        for r, path in zip(mine, paths):
            text, steps = r[4], path + up
            if r[0] is not None and crc32(str(r[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf(r, text)
            for left, right in steps:
                node = digest([left, node, right])
            yield (r[0], leaf(r, r[4]), subroot, root, digest(a + b for a, b in steps), node, node == root)


def rows_of(source, ids):
    return [(i, source, "en" if i % 3 else None, i % 7, f"Text É {i}" if i % 11 else None, i, "x") for i in ids]


@pytest.mark.parametrize("rows", [
    rows_of("a", [5]),
    rows_of("a", range(16)) + rows_of(None, range(20, 37)),
    # One large source of three levels, small ones, an empty name, repeated and NULL ids.
    rows_of("big", range(600)) + rows_of("", range(600, 602)) + rows_of("é", range(700, 957)) + rows_of("z", [3])
    + [(4000, "z", None, None, "", 1, None)] * 2 + [(None, "z", None, None, "A", 1, None)],
])
def test_proofs_equal_a_plain_tree(spark, rows):
    found = [tuple(r) for r in check_documents(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)
    assert any(not r[-1] for r in found) == (len(rows) > 1)


def test_empty_dataset_has_no_proofs(spark):
    assert check_documents(spark.createDataFrame([], SCHEMA)).collect() == []
