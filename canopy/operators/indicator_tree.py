"""Entropy trees over binned numbers and one-hot indicators, without a column per indicator.

An indicator parts the rows with one value of a field from all others.  So the classes
counted per field and value give the gain of every indicator, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.exact_tree import gain
from canopy.session import WorkTables


def grow(rows: DataFrame, bins: list[str], categories: list[str], label: str = "label", max_depth: int = 5) -> dict[int, dict]:
    """Nodes by number (root 1, children 2n and 2n+1), each with prediction, and field and value if it has a split.

    `bins` are columns with the number of a value's bin, `categories` columns with the
    number of a category, NULL if it has no indicator.  The left child gets the bins up
    to `value`, or every category but `value`.
    """
    nodes: dict[int, dict] = {}
    fields = [*bins, *categories]
    pairs = [x for i, f in enumerate(fields) for x in (F.lit(i), F.col(f))]
    tables = WorkTables(rows.sparkSession, "indicator-tree")
    rows = tables.keep(rows.select(F.col(label).cast("int").alias("y"), *[F.col(f).cast("int").alias(f) for f in fields]))
    upward = Window.partitionBy("node", "field").orderBy("value")
    for depth in range(max_depth + 1):
        active = rows.withColumn("node", leaf(nodes)).where(F.col("node") >= 1 << depth)
        values = active.select("node", "y", F.stack(F.lit(len(fields)), *pairs).alias("field", "value"))
        counts = tables.keep(values.groupBy("node", "field", "value").agg(F.count("*").alias("n"), F.sum("y").alias("p")))
        whole = counts.where("field = 0").groupBy("node").agg(F.sum("n").alias("rows"), F.sum("p").alias("positives"))
        is_bin = F.col("field") < len(bins)
        below = counts.where(is_bin).withColumns({"ln": F.sum("n").over(upward), "lp": F.sum("p").over(upward)}).join(F.broadcast(whole), "node")
        others = counts.where(~is_bin).join(F.broadcast(whole), "node").withColumns({"ln": F.expr("rows - n"), "lp": F.expr("positives - p")})
        found = below.unionByName(others).withColumn("gain", F.when(F.col("value").isNotNull(), gain("ln", "lp")))
        order = F.when(F.col("gain") > 0, F.struct("gain", -F.col("field"), -F.col("value")))
        best = found.groupBy("node").agg(F.first("rows").alias("rows"), F.first("positives").alias("positives"), F.max_by(F.struct("field", "value"), order).alias("split"))
        level = best.collect()  # at most 2^depth rows
        for r in level:
            nodes[r["node"]] = {"prediction": int(2 * r["positives"] > r["rows"])}
            if r["split"] and depth < max_depth:
                field = fields[r["split"]["field"]]
                nodes[r["node"]] |= {"field": field, "value": r["split"]["value"], "is_bin": field in bins}
        if not any("field" in nodes[r["node"]] for r in level):
            break
    tables.drop()
    return nodes


def leaf(nodes: dict[int, dict], node: int = 1) -> Column:
    """Number of the deepest node that a row reaches."""
    split = nodes.get(node, {})
    if "field" not in split:
        return F.lit(node)
    value = F.col(split["field"])
    goes_left = value <= split["value"] if split["is_bin"] else ~value.eqNullSafe(F.lit(split["value"]))
    return F.when(goes_left, leaf(nodes, 2 * node)).otherwise(leaf(nodes, 2 * node + 1))


def predict(nodes: dict[int, dict]) -> Column:
    """Class of the leaf that a row reaches."""
    classes = F.create_map(*[F.lit(x) for node, found in nodes.items() for x in (node, found["prediction"])])
    return F.element_at(classes, leaf(nodes))
