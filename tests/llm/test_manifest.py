"""The manifest against plain loops over small made-up tables."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from geotrace.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grow(nodes, arity):
    """Root and, for every leaf, the siblings from leaf to root."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            run = nodes[k // arity * arity :][:arity]
            path.append(("".join(run[: k % arity]), "".join(run[k % arity + 1 :])))
        at = [k // arity for k in at]
        nodes = [h(*nodes[k : k + arity]) for k in range(0, len(nodes), arity)]
    return nodes[0], paths


def expected(rows, arity):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {name: grow([leaf(r) for r in groups[name]], arity) for name in names}
    root, tops = grow([trees[name][0] for name in names], arity)
    for name, top in zip(names, tops):
        for row, path in zip(groups[name], trees[name][1]):
            yield row[0], leaf(row), trees[name][0], root, tuple(path + top)


def made_up(n, sources, seed):
    r = random.Random(seed)
    rows = [(k, r.choice(sources), r.choice([None, "", "ä\nb", f"text {k}"])) for k in range(n)]
    return rows + rows[:3] + [(None, None, None), (None, "b", "x"), (7, "b", "another row with this id")]


@pytest.mark.parametrize("arity, n, sources", [(3, 60, ["b", None, "Ä", "a", "c"]), (2, 21, ["a", "b"]), (4, 5, ["a"])])
def test_equals_plain_loops(spark, arity, n, sources):
    rows = made_up(n, sources, n)
    docs = spark.createDataFrame([(*r, 1, "mine") for r in rows], "doc_id long, source string, text string, node int, tree string")
    signed = manifest.build(docs, ["doc_id", "source", "text"], arity=arity, keep=["node", "tree"])
    signed = signed.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn("joined", manifest.siblings(F.col("proof")))
    got = signed.collect()
    key = lambda row: tuple(str(v) for v in row)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof)) for r in got), key=key) == sorted(expected(rows, arity), key=key)
    assert all(r.folded == r.root and (r.node, r.tree) == (1, "mine") for r in got)
    assert all(r.joined == "".join(s.left + s.right for s in r.proof) for r in got)


def test_an_altered_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(k, "a", f"text {k}") for k in range(10)], "doc_id long, source string, text string")
    received = manifest.row_digest(F.col("doc_id"), F.when(F.col("doc_id") == 4, F.lit("altered for the test")).otherwise(F.col("text")))
    signed = manifest.build(docs.withColumn("received", received), ["doc_id", "text"], keep=["received"])
    wrong = signed.where(manifest.fold(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [4]


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    (only,) = manifest.build(docs, ["text"]).collect()
    assert only.leaf == only.subroot == only.root == leaf(["x"]) and only.proof == []
    assert manifest.build(docs.where("doc_id = 2"), ["text"]).collect() == []
