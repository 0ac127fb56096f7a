"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its minimum neighbour under a new pseudo-random ordering.
A component shrinks by a constant factor per iteration regardless of topology, so a chain of n
nodes takes O(log n) iterations. Converged components drop out, so later iterations process
little data.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, xxhash64

from giftledger.operators.skew import skewed_join
from giftledger.sources.scratch import materialize


def relabel(
    rows: DataFrame, column: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its label, if any. Handles skew in ``column``."""
    lookup = labels.selectExpr(f"node AS {column}", "label AS _new_label")
    relabelled = skewed_join(rows, lookup, [column], spread_by, "left")
    return relabelled.withColumn(column, coalesce("_new_label", column)).drop(
        "_new_label"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_neighbour_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours in this iteration's ordering.

    The first iteration uses the natural node ordering, so any star graph centred on its minimum
    node converges immediately.
    """

    def sort_key_sql(node: str) -> str:
        priority = f"xxhash64({iteration}, {node})" if iteration else "0"
        return f"struct({priority} AS priority, {node} AS label)"

    min_endpoint = f"least({sort_key_sql('a')}, {sort_key_sql('b')})"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS best")
        .groupBy("node")
        .agg(F.min("best")["label"].alias("label"))
    )


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Return the component ``label`` of each ``node`` with an edge ``(a, b)`` to another node.

    The label is one of the component's nodes. Each iteration and the result are materialized in
    the scratch ``folder``, which must be empty. This truncates the query plan and limits
    recomputation after an executor failure to part of one iteration.
    """
    label_stack = []
    for iteration in count():
        edges = materialize(_normalize_edges(edges), f"edges-{iteration}", folder)
        if label_stack and edges.isEmpty():
            break
        representatives = materialize(
            _min_neighbour_labels(edges, iteration), f"leaders-{iteration}", folder
        )
        label_stack.append(representatives)
        edges = edges.withColumn("edge", xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            edges = relabel(edges, endpoint, representatives, spread_by="edge")

    labels = label_stack.pop()
    while label_stack:
        propagated = relabel(label_stack.pop(), "label", labels, spread_by="node")
        labels = materialize(propagated, f"labels-{len(label_stack)}", folder)
    return labels
