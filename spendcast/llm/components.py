"""Connected components of a graph with 64-bit nodes, by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.frames import salted_join
from spendcast.llm.text_batches import ColumnBatch, map_batches
from spendcast.operators.skew import find_skewed_keys
from spendcast.session import checkpoint_reliably

MAX_RESIDUAL_EDGES = 500_000

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges: DataFrame, max_residual_edges: int = MAX_RESIDUAL_EDGES
) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`) with its `component`, identified by one of its member nodes.

    Each iteration uses an aggregation to merge every node into its neighbor with the lowest hash, and the joins salt
    high-degree nodes. The number of iterations is logarithmic in the size of the largest component, even for a path
    graph. Once at most `max_residual_edges` remain between the merged nodes, a single task resolves them.
    """
    edges = checkpoint_reliably(edges.select("a", "b"))
    leader_mappings = []
    for iteration in count():
        min_endpoint = f"if(xxhash64({iteration}, a) < xxhash64({iteration}, b), a, b)"
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_endpoint} AS neighbor"
        )
        leader_agg = F.expr(
            f"min_by(neighbor, xxhash64({iteration}, neighbor)) AS leader"
        )
        leaders = checkpoint_reliably(endpoints.groupBy("node").agg(leader_agg))
        leader_mappings.append(leaders)
        with_leader_a = salted_join(
            edges, leaders.toDF("a", "leader_a"), find_skewed_keys(edges, "a")
        )
        edges = checkpoint_reliably(
            salted_join(
                with_leader_a,
                leaders.toDF("b", "leader_b"),
                find_skewed_keys(edges, "b"),
            )
            .filter("leader_a != leader_b")
            .selectExpr(
                "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
            )
            .distinct()
        )
        if edges.count() <= max_residual_edges:
            break

    components = map_batches(
        edges.coalesce(1), _resolve_residual_edges, "node long, component long"
    )
    for leaders in reversed(leader_mappings):
        joined = salted_join(
            leaders,
            components.toDF("leader", "component"),
            find_skewed_keys(leaders, "leader"),
            "left",
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def contract_to_stars(chunks: Iterable[Edges]) -> Edges:
    """Contract each component to a star rooted at its smallest node, leaving no more edges than nodes."""
    members = roots = np.zeros(0, np.int64)
    for a, b in chunks:
        nodes, endpoints = np.unique(
            np.concatenate([members, a, roots, b]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        non_root_mask = parent != np.arange(len(nodes))
        members = nodes[non_root_mask]
        roots = nodes[parent[non_root_mask]]
    return members, roots


def _resolve_residual_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    nodes, roots = contract_to_stars(
        (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
    )
    yield {"node": nodes, "component": roots}
