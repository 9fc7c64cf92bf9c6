"""Iterative graph algorithms over the links between posts and between authors.

Every iteration is staged to shared scratch storage. This truncates the lineage, so query plans
do not grow and losing an executor costs at most one iteration.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postharbor.operators.combine import union_by_name
from postharbor.operators.skew import HotKeys, join_many_to_one
from postharbor.workspace import cached, stage

# Maximum frontier size (number of branches) a fork can expand to in the first iteration.
FIRST_ROOM = 16
BRANCH_HISTORY_LENGTH = 6


def follow_links(links: DataFrame) -> DataFrame:
    """Follow ``next`` from each ``id`` to its ``end``, the first id with no outgoing link.

    Returns ``id``, ``end`` and ``steps``; the last two are null if the walk enters a cycle.
    Uses pointer jumping: each iteration appends the walk that starts at the current endpoint,
    doubling the length, so a chain of a million steps takes twenty iterations.
    """
    initial_state = {
        "end": F.col("next"),
        "steps": F.lit(1).cast("bigint"),
        "done": F.lit(False),
    }
    active_walks = stage(
        links.withColumns(initial_state).select("id", *initial_state), "walks"
    )
    finished_dfs = [active_walks.limit(0)]
    active_count = active_walks.count()
    previous_count = None
    # Every walk length up to the maximum occurs, so if an iteration finishes no walk, only cycles remain.
    while active_count not in (0, previous_count):
        walks = stage(
            _jump_pointers(
                active_walks, union_by_name(active_walks, *finished_dfs), active_count
            ),
            "walks",
        )
        active_walks = walks.filter(~F.col("done"))
        finished_dfs.append(walks.filter("done"))
        active_count, previous_count = active_walks.count(), active_count
    return union_by_name(active_walks.select("id"), *finished_dfs).select(
        "id", "end", "steps"
    )


def _jump_pointers(
    active_walks: DataFrame, all_walks: DataFrame, active_count: int
) -> DataFrame:
    successors = all_walks.select(
        F.col("id").alias("end"), F.struct("end", "steps", "done").alias("ahead")
    )
    return (
        HotKeys.of(active_walks, "end", row_count=active_count)
        .join(active_walks, successors, "end", spread_by="id")
        .select(
            "id",
            F.coalesce("ahead.end", "end").alias("end"),
            (F.col("steps") + F.zeroifnull("ahead.steps")).alias("steps"),
            F.coalesce("ahead.done", F.lit(True)).alias("done"),
        )
    )


def find_nearest_marked(nodes: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each unmarked node to a marked node, and that node's id as ``source_id``.

    Ties go to the smallest ``source_id``. Nodes that cannot reach a marked node are omitted.

    Nodes have ``id``, ``marked`` and ``links``, a short array of distinct ids. Chains of single-link
    nodes are traversed by :func:`follow_links`, so only forks (nodes with multiple links) need
    :func:`_resolve_fork_routes`.
    """
    nodes = _drop_dangling_fork_links(
        stage(nodes.filter(F.col("marked") | (F.size("links") > 0)), "nodes")
    )
    unmarked = nodes.filter(~F.col("marked"))
    single_links = unmarked.filter(F.size("links") == 1).select(
        "id", F.get("links", 0).alias("next")
    )
    chains = follow_links(single_links).filter(F.col("end").isNotNull())

    zero_hop_route = F.struct(
        F.lit(0).cast("bigint").alias("hops"), F.col("id").alias("source_id")
    )
    marked = nodes.filter("marked").select("id", zero_hop_route.alias("best"))
    forks = _resolve_fork_routes(unmarked.filter(F.size("links") > 1), chains, marked)
    routes = union_by_name(
        forks,
        _extend_walks(chains, union_by_name(marked, forks), HotKeys.of(chains, "end")),
    )
    return routes.select(
        "id", F.col("best.hops").cast("int").alias("hops"), "best.source_id"
    )


def _drop_dangling_fork_links(nodes: DataFrame) -> DataFrame:
    """Drop fork links that point to ids missing from ``nodes``. This reduces most forks to chain nodes."""
    is_fork = ~F.col("marked") & (F.size("links") > 1)
    if nodes.filter(is_fork).isEmpty():
        return nodes
    branches = nodes.filter(is_fork).select(
        "id", "marked", F.explode("links").alias("next")
    )
    valid_links = join_many_to_one(
        branches,
        nodes.select(F.col("id").alias("next")),
        "next",
        spread_by="id",
        how="left_semi",
    )
    forks = valid_links.groupBy("id", "marked").agg(
        F.collect_list("next").alias("links")
    )
    return union_by_name(nodes.filter(~is_fork), stage(forks, "forks"))


def _resolve_fork_routes(
    forks: DataFrame, chains: DataFrame, marked: DataFrame
) -> DataFrame:
    """Find each fork's shortest route to a marked node by path doubling.

    Each fork tracks its best route so far and a frontier of branches that may still improve on it. Each
    iteration replaces a branch with the branches of the fork it ends at, doubling the search depth. A few
    visited branches just ``behind`` the frontier are also retained, to prune longer paths that would otherwise
    widen it. Only unresolved forks are rewritten, and the loop stops when no route improves.

    Doubling a frontier is quadratic in its size, and in a well-connected graph would produce all node pairs
    even though their routes are short. The frontier limit therefore grows with the square root of the iteration
    count: a frontier of ``k`` times ``FIRST_ROOM`` waits at most ``k * k`` iterations, regardless of route length.
    """
    if forks.isEmpty():
        return marked.limit(0)
    branches = _contract_chains(
        forks.select("id", F.explode("links").alias("next")), chains
    )
    null_route = F.lit(None).cast(marked.schema["best"].dataType).alias("best")
    branch_list = F.collect_list(
        _branch_struct(F.col("end"), F.col("steps"), F.lit(False))
    )
    branch_list = F.array_append(
        branch_list, _branch_struct(F.col("id"), F.lit(0), F.lit(True))
    ).alias("branches")
    active_forks = stage(branches.groupBy("id").agg(null_route, branch_list), "forks")
    resolved_dfs = [
        marked.withColumn(
            "branches", F.array().cast(active_forks.schema["branches"].dataType)
        )
    ]
    for iteration in itertools.count(1):
        frontier_limit = math.isqrt(FIRST_ROOM**2 * iteration)
        updated = stage(
            _run_doubling_step(
                active_forks, union_by_name(active_forks, *resolved_dfs), frontier_limit
            ),
            "forks",
        )
        routes = updated.drop("improved")
        active_forks = routes.filter(F.size("branches") > 0)
        resolved_dfs.append(
            routes.filter((F.size("branches") == 0) & F.col("best").isNotNull())
        )
        if not all(
            updated.agg(F.bool_or("improved"), F.max(F.size("branches"))).first()
        ):
            return (
                union_by_name(active_forks, *resolved_dfs[1:])
                .filter(F.col("best").isNotNull())
                .select("id", "best")
            )


def _branch_struct(end: Column, steps: Column, behind: Column) -> Column:
    return F.struct(
        end.alias("end"), steps.cast("bigint").alias("steps"), behind.alias("behind")
    )


def _run_doubling_step(
    active_forks: DataFrame, known: DataFrame, frontier_limit: int
) -> DataFrame:
    """Run one path-doubling iteration.

    A fork whose new frontier would exceed ``frontier_limit`` keeps its current branches and still
    receives route improvements through them.
    """

    def extend_branch(branch: Column) -> Column:
        return _branch_struct(
            branch["end"],
            branch["steps"] + F.col("steps"),
            branch["behind"] | F.col("behind"),
        )

    def can_improve_route(branch: Column) -> Column:
        within_best_hops = F.coalesce(
            branch["steps"] <= F.col("best.hops"), F.lit(True)
        )
        return ~branch["behind"] & (branch["end"] != F.col("id")) & within_best_hops

    successors = known.select(
        F.col("id").alias("end"), F.struct("best", "branches").alias("ahead")
    )
    joined = join_many_to_one(
        active_forks.select("id", "best", F.inline("branches")),
        successors,
        "end",
        spread_by="id",
    )
    candidate_route = F.col("ahead.best").withField(
        "hops", F.col("ahead.best.hops") + F.col("steps")
    )
    aggregated = joined.groupBy("id").agg(
        F.min("best").alias("before"),
        F.min(F.least("best", candidate_route)).alias("best"),
        F.collect_list(
            F.when(F.size("ahead.branches") > 0, F.struct("end", "steps", "behind"))
        ).alias("own"),
        F.sort_array(
            F.flatten(F.collect_list(F.transform("ahead.branches", extend_branch)))
        ).alias("onward"),
    )
    shortest_per_end = F.filter(
        "onward",
        lambda branch, i: ~branch["end"].eqNullSafe(F.get("onward", i - 1)["end"]),
    )
    aggregated = aggregated.withColumn("onward", shortest_per_end)
    within_limit = F.size(F.filter("onward", can_improve_route)) <= frontier_limit
    aggregated = aggregated.withColumn(
        "onward", F.when(within_limit, F.col("onward")).otherwise(F.col("own"))
    )

    frontier = F.filter("onward", can_improve_route)
    visited = F.filter("onward", lambda branch: branch["behind"])
    farthest_first = F.array_sort(
        visited,
        lambda left, right: F.signum(right["steps"] - left["steps"]).cast("int"),
    )
    branches = F.when(
        F.size(frontier) > 0,
        F.concat(frontier, F.slice(farthest_first, 1, BRANCH_HISTORY_LENGTH)),
    ).otherwise(frontier)
    improved = ~F.col("best").eqNullSafe(F.col("before"))
    return aggregated.select(
        "id", "best", branches.alias("branches"), improved.alias("improved")
    )


def _contract_chains(links: DataFrame, chains: DataFrame) -> DataFrame:
    """Extend each link to the end of the chain it points to, if any."""
    joined = join_many_to_one(
        links, chains.withColumnRenamed("id", "next"), "next", spread_by="id"
    )
    return joined.select(
        "id",
        F.coalesce("end", "next").alias("end"),
        (F.zeroifnull("steps") + 1).alias("steps"),
    )


def _extend_walks(walks: DataFrame, routes: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join each walk to the best route from its endpoint and add the walk's steps to the hop count."""
    joined = hot_keys.join(
        walks, routes.withColumnRenamed("id", "end"), "end", spread_by="id", how="inner"
    )
    return joined.select(
        "id",
        F.col("best")
        .withField("hops", F.col("best.hops") + F.col("steps"))
        .alias("best"),
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over distinct ``source``, ``target`` and ``weight`` rows.

    Returns ``node``, ``incoming`` weight and ``score``. A dangling node (one with no outgoing edges)
    distributes its score evenly across all nodes. Since scores sum to 1, the uniform base score can be
    derived from the total contribution along edges, so only nodes with incoming edges need a row between
    iterations. The edges are partitioned once and are not shuffled again.
    """
    edges = stage(edges, "edges")
    nodes = stage(_compute_node_weights(edges), "nodes")
    node_count = nodes.count()
    if not node_count:
        return nodes.select("node", "incoming", F.lit(0.0).alias("score"))

    hot_keys = HotKeys.of(edges, "source")
    join_keys = hot_keys.join_columns("source")
    normalized_edges = (
        hot_keys.salt(edges, "source", spread_by="target")
        .join(
            hot_keys.replicate(nodes.withColumnRenamed("node", "source"), "source"),
            join_keys,
        )
        .select(
            *join_keys, "target", (F.col("weight") / F.col("outgoing")).alias("share")
        )
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    )
    contributions = nodes.select("node", F.lit(0.0).alias("passed")).limit(0)
    score = F.lit(1 / node_count)
    with cached(normalized_edges):
        for _ in range(iterations):
            next_contributions = (
                normalized_edges.join(
                    hot_keys.replicate(
                        contributions.withColumnRenamed("node", "source"), "source"
                    ),
                    join_keys,
                    "left",
                )
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("share") * score).alias("passed"))
            )
            contributions = stage(next_contributions, "ranks")
            base_score = (
                1 - damping * contributions.agg(F.sum("passed")).first()[0]
            ) / node_count
            score = base_score + damping * F.zeroifnull("passed")
    return nodes.join(contributions, "node", "left").select(
        "node", "incoming", score.alias("score")
    )


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    endpoints = union_by_name(
        edges.select(F.col("source").alias("node"), F.col("weight").alias("outgoing")),
        edges.select(F.col("target").alias("node"), F.col("weight").alias("incoming")),
    )
    return endpoints.groupBy("node").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in ("outgoing", "incoming")]
    )
