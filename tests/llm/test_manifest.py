"""The dataset manifest against a tree that plain loops build, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest

from draftline.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, part string, path string"


def _hash(content: str) -> str:
    return hashlib.sha256(content.encode()).hexdigest()


def _leaf(*fields) -> str:
    return _hash("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _prove(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root of a list of nodes, and the siblings before and after each of them at every level."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for path, at in zip(paths, above, strict=True):
            path.append((runs[at // 16][: at % 16], runs[at // 16][at % 16 + 1 :]))
        above = [at // 16 for at in above]
        nodes = [_hash("".join(run)) for run in runs]
    return nodes[0], paths


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        leaves = sorted((r for r in rows if r[1] == source), key=lambda r: r[0])
        trees[source] = leaves, *_prove([_leaf(*r[:5]) for r in leaves])
    root, upper = _prove([trees[s][1] for s in sources])
    found = {}
    for source, above in zip(sources, upper, strict=True):
        leaves, subroot, paths = trees[source]
        for row, path in zip(leaves, paths, strict=True):
            path = path + above
            node = _leaf(*row[:4], row[5])
            for left, right in path:
                node = _hash("".join([*left, node, *right]))
            proof = _hash("".join(d for left, right in path for d in left + right))
            found[row[0]] = (_leaf(*row[:5]), subroot, root, proof, node, node == root)
    return found


def _rows(sizes: dict[str | None, int]):
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(rows) * 7 % 10_007
            text = [None, "", "Größe 漢字", "Same TEXT", f"Text {i}"][i % 5]
            rows.append((i, source, [None, "en"][i % 2], None if i % 11 == 0 else i, text, text and text.lower(), "x", "y"))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {None: 1, "": 1}, {None: 3, "": 16, "a": 17, "B": 257, "é": 1, "漢": 273}, {f"s{i}": 1 + i % 3 for i in range(40)}],
)
def test_manifest_equals_plain_loops(spark, sizes):
    rows = _rows(sizes)
    got = manifest.verified_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _expected(rows)


def test_empty_table_and_repeated_rows(spark):
    table = spark.createDataFrame(_rows({"a": 20}), SCHEMA)
    assert manifest.verified_copies(table.where("false")).count() == 0
    twice = manifest.verified_copies(table.withColumn("received", table["text"]).union(table.withColumn("received", table["text"]))).collect()
    assert len(twice) == 40 and all(r.verified for r in twice)
