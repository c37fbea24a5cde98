"""Forest traversal and connected components, with an iteration count logarithmic in the longest path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.operators.lookup import join_dimension
from caretables.sources.scratch import stage_df


def resolve_forest(nodes: DataFrame, sum_columns: Sequence[str] = ()) -> DataFrame:
    """Compute the ``root`` and ``depth`` of every ``node`` by following ``parent`` pointers.

    A parent is another node, or null for a root. Each column in ``sum_columns`` is summed over the node
    and all its descendants. All results are null for nodes in a cycle and for their descendants.

    Uses pointer jumping: each iteration doubles the distance covered by every pointer and sum. Each
    iteration resolves at least one remaining path to a root, so if none is resolved, only cycles remain.
    """
    is_unresolved = F.col("ancestor").isNotNull()
    initial_state, counts = stage_df(
        nodes.select(
            "node",
            F.col("parent").alias("ancestor"),
            F.coalesce("parent", "node").alias("root"),
            F.col("parent").isNotNull().cast("long").alias("depth"),
            *sum_columns,
        ),
        unfinished=is_unresolved,
    )
    parents = (
        initial_state.filter(is_unresolved)
        .select(F.col("ancestor").alias("node"))
        .distinct()
    )
    roots = initial_state.filter(~is_unresolved)
    state = initial_state.filter(is_unresolved).unionByName(
        roots.join(parents, "node", "left_semi")
    )
    previous_unresolved_count = None
    while counts["unfinished"] not in (0, previous_unresolved_count):
        previous_unresolved_count = counts["unfinished"]
        state, counts = stage_df(
            _pointer_jumping_step(state, sum_columns), unfinished=is_unresolved
        )

    resolved = state.unionByName(roots.join(parents, "node", "left_anti"))
    return resolved.select(
        "node",
        *[
            F.when(~is_unresolved, F.col(name)).alias(name)
            for name in ("root", "depth", *sum_columns)
        ],
    )


def _pointer_jumping_step(state: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping iteration.

    Before iteration k, ``ancestor`` is 2^k levels up and the sums cover descendants fewer than 2^k levels down.
    """
    unresolved = state.filter("ancestor IS NOT NULL")
    ancestors = state.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "root", "depth").alias("above"),
    )
    advanced = join_dimension(unresolved, ancestors, ["ancestor"], "inner").selectExpr(
        "node",
        "above.ancestor",
        "above.root",
        "depth + above.depth AS depth",
        *sum_columns,
    )
    next_state = state.filter("ancestor IS NULL").unionByName(advanced)
    if not sum_columns:
        return next_state
    descendant_sums = unresolved.groupBy(F.col("ancestor").alias("node")).agg(
        F.struct(*[F.sum(name).alias(name) for name in sum_columns]).alias("below")
    )
    updated_sums = {
        name: F.col(name) + F.coalesce(F.col("below")[name], F.lit(0))
        for name in sum_columns
    }
    return (
        next_state.join(descendant_sums, "node", "left")
        .withColumns(updated_sums)
        .drop("below")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each node of an undirected edge list (``node``, ``neighbour``).

    The label is an arbitrary node of the component. Uses randomised contraction: each iteration maps
    every node to itself or a neighbour and relabels the edges, shrinking the graph by a constant
    factor. The mappings are then composed in reverse order.
    """
    graph, counts = stage_df(_to_undirected(edges))
    mappings = []
    while counts["rows"]:
        mapping = _choose_contraction_targets(graph, len(mappings))
        mappings.append(mapping)
        partially_contracted = join_dimension(graph, mapping, ["node"]).selectExpr(
            "neighbour AS node", "component AS neighbour"
        )
        contracted = join_dimension(partially_contracted, mapping, ["node"]).selectExpr(
            "component AS node", "neighbour"
        )
        graph, counts = stage_df(_to_undirected(contracted))

    labels = (
        mappings.pop() if mappings else graph.selectExpr("node", "node AS component")
    )
    for mapping in reversed(mappings):
        label_lookup = labels.selectExpr("node AS component", "component AS onward")
        labels = join_dimension(mapping, label_lookup, ["component"]).selectExpr(
            "node", "coalesce(onward, component) AS component"
        )
    return labels


def _choose_contraction_targets(graph: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours.

    That only halves a star graph, so on odd iterations a leaf node is always mapped to its neighbour.
    """
    candidates = graph.withColumn("candidate", F.explode(F.array("node", "neighbour")))
    target = F.min_by(
        "candidate", F.struct(F.xxhash64(F.lit(iteration), "candidate"), "candidate")
    )
    if iteration % 2:
        target = F.when(
            F.min("neighbour") == F.max("neighbour"), F.min("neighbour")
        ).otherwise(target)
    return candidates.groupBy("node").agg(target.alias("component"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    both_directions_sql = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    return edges.filter("node <> neighbour").selectExpr(both_directions_sql).distinct()
