"""Graph algorithms that handle paths of any length in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tailback.operators.joins import skew_join
from tailback.storage.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its connected ``component``.

    A component is identified by one of its nodes. Each iteration merges every node into the
    neighbour with the lowest hash, until no edges remain. This removes a constant fraction of the
    nodes per iteration regardless of topology (randomised contraction; Bögeholz, Brand and
    Todor, 2020). Self-loops are ignored.
    """
    edges, metrics = materialize_with_metrics(
        edges.where("a != b").select("a", "b"), n=count("*")
    )
    merges = []
    while metrics["n"]:
        merges.append(materialize(_choose_merge_targets(edges, number=len(merges))))
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, merges[-1]), n=count("*")
        )

    labels = (merges.pop() if merges else edges).toDF("node", "component")
    for targets in reversed(merges):
        merged = skew_join(
            targets, labels.withColumnRenamed("node", "target"), ["target"], "left"
        )
        labels = merged.selectExpr("node", "coalesce(component, target) AS component")
    return labels


def connected_groups(
    edges: DataFrame, node_names: DataFrame | None = None
) -> DataFrame:
    """Return each ``node`` with its component's smallest node (``group_id``) and ``group_size``.

    Each iteration shuffles the nodes several times, so prefer numeric ids to long names. If
    ``node_names`` maps each ``node`` to a ``name``, the result is as if the edges used those names.
    """
    labels = connected_components(edges)
    if node_names is not None:
        labels = labels.join(node_names, "node").selectExpr("name AS node", "component")
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(labels, groups, ["component"]).drop("component")


@frees_scratch
def trace_to_roots(links: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``depth`` to a forest given as one ``id``, ``parent_id`` row per child.

    Uses pointer jumping: in each iteration, an unresolved node takes its ancestor's pointer,
    doubling the distance covered.
    """
    state = materialize(
        links.selectExpr(
            "id", "parent_id", "parent_id AS root_id", "1 AS depth", "false AS done"
        )
    )
    while True:
        ancestors = state.selectExpr(
            "id AS root_id", "struct(root_id, depth, done) AS onward"
        )
        updated = skew_join(
            state.where("NOT done"), ancestors, ["root_id"], "left"
        ).selectExpr(
            "id",
            "parent_id",
            "coalesce(onward.root_id, root_id) AS root_id",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.done, true) AS done",
        )
        state, metrics = materialize_with_metrics(
            state.where("done").unionByName(updated),
            unfinished=expr("count_if(NOT done)"),
        )
        if not metrics["unfinished"]:
            return state.drop("done")


def _choose_merge_targets(edges: DataFrame, number: int) -> DataFrame:
    """Choose each node's lowest-hash merge target for iteration ``number``.

    On even iterations a node cannot be its own target, so a star of any size contracts at once.
    """
    candidates = ["neighbour", "node"] if number % 2 else ["neighbour"]
    hashes_sql = ", ".join(
        f"struct(xxhash64({col}, {number}) AS draw, {col} AS id)" for col in candidates
    )
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(expr(f"min(array_min(array({hashes_sql}))).id AS target"))
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = skew_join(edges, targets.toDF(endpoint, f"new_{endpoint}"), [endpoint])
    return (
        edges.where("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
