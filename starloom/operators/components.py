"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
pass every node merges into the node with the smallest hash among itself and its neighbours. This
shrinks any graph, whether a long chain or a star, by a constant factor in expectation. Passes
continue until the remaining edges fit in one task, regardless of the input size.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.operators.skew import lookup_join
from starloom.schemas import schema
from starloom.session import get_tuning_option
from starloom.sources.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge to another node.

    ``edges`` must have two columns. A component's ID is one of its nodes, so a node missing from
    the result can use itself as its component ID.
    """
    max_task_rows = get_tuning_option(edges.sparkSession, "taskGraphRows")
    with Scratch() as scratch:
        edges, edge_count = scratch.keep_counted(_normalise_edges(edges.toDF("a", "b")))
        leaders_by_pass = []
        while edge_count > max_task_rows:
            leaders = scratch.keep(_choose_leaders(edges, seed=len(leaders_by_pass)))
            leaders_by_pass.append(leaders)
            edges, edge_count = scratch.keep_counted(_contract_edges(edges, leaders))
        labels = _label_with_union_find(edges)
        for leaders in reversed(leaders_by_pass):
            leader_labels = scratch.keep(labels).withColumnRenamed("node", "leader")
            labels = lookup_join(leaders, leader_labels, "leader", "left").selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        return materialize(labels)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node: str) -> str:
        return f"struct(xxhash64({seed}, {node}) AS lot, {node} AS node)"

    min_endpoint = f"least({build_sort_key('a')}, {build_sort_key('b')})"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS best")
        .groupBy("node")
        .agg(F.expr("min(best).node AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for end in ("a", "b"):
        joined = lookup_join(
            joined, leaders.toDF(end, f"leader_{end}"), end, like=edges
        )
    return _normalise_edges(joined.selectExpr("leader_a AS a", "leader_b AS b"))


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Label components with union-find. The edges must be known to fit in a single task."""
    node_type = edges.schema["a"].dataType
    output_schema = schema(node=node_type, component=node_type)
    arrow_schema = to_arrow_schema(output_schema)

    def label_partition(batches):
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(b)] = find_root(a)
        yield pa.record_batch(
            [list(parent), [find_root(node) for node in parent]], arrow_schema
        )

    return edges.coalesce(1).mapInArrow(label_partition, output_schema)
