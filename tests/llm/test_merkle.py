"""Proofs of a dataset's rows against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from canopy.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests):
    """Root of the digests and, for each, what is hashed before and after it on every level."""
    proofs, at, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        for leaf, own in enumerate(at):
            run = own // 16 * 16
            proofs[leaf].append(("".join(nodes[run:own]), "".join(nodes[own + 1 : run + 16])))
            at[leaf] = own // 16
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def plain_manifest(rows):
    """(group, order, digest) -> subroot, root and proof."""
    groups = sorted({row[0] for row in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups}
    trees = {g: plain_tree([r[2] for r in members[g]]) for g in groups}
    root, tops = plain_tree([trees[g][0] for g in groups])
    return sorted(
        ((*row, trees[g][0], root, proof + top) for g, top in zip(groups, tops, strict=True) for row, proof in zip(members[g], trees[g][1], strict=True)),
        key=str,
    )


def test_proofs_match_a_plain_tree(spark):
    sizes = {None: 1, "": 2, "b": 16, "B": 17, "é": 256, "z": 257, "hot": 4500}
    rows = [(group, i * 7 % size if i else None, sha(f"{group}-{i}")) for group, size in sizes.items() for i in range(size)]
    rows += [("b", 3, sha("twice")), ("b", 3, sha("twice"))]
    table = spark.createDataFrame([(*row, "old") for row in rows], "`group` string, `order` long, leaf string, root string")
    proven = merkle.manifest(table.repartition(5), "group", "order")
    assert proven.columns == ["group", "order", "leaf", "subroot", "root", "proof"]
    found = [(*row[:5], [tuple(step) for step in row["proof"]]) for row in proven.collect()]
    assert sorted(found, key=str) == plain_manifest(rows)


def test_folding_shows_changed_rows(spark):
    table = spark.range(300).select("id", F.lit("s").alias("source"), merkle.row_digest([F.col("id")]).alias("leaf"))
    proven = merkle.manifest(table, "source", "id")
    kept = merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root")
    changed = merkle.fold(merkle.row_digest([F.col("id") + 1]), F.col("proof")) == F.col("root")
    assert proven.select(kept.alias("kept"), changed.alias("changed")).distinct().collect() == [(True, False)]


def test_digests_tell_values_and_nulls_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", "é")], "x string, y string")
    found = [row[0] for row in rows.select(merkle.row_digest([F.col("x"), F.col("y")])).collect()]
    assert found == [sha("1:a2:bc"), sha("2:ab1:c"), sha("-1:-"), sha("1:--"), sha("0:2:é")]


def test_no_rows_have_no_proofs(spark):
    none = spark.createDataFrame([], "source string, id long, leaf string")
    assert merkle.manifest(none, "source", "id").collect() == []
