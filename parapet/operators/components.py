"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parapet.kernels.arrays import smallest_connected
from parapet.operators.skew import join_summary
from parapet.session import checkpoint, checkpoint_observing

MAX_TASK_LINKS = 1_000_000


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of about ``limit`` edges with one edge per node, to its smallest reachable node."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        return pa.record_batch(
            [nodes, nodes[smallest_connected(*endpoints.reshape(2, -1), len(nodes))]],
            edges.schema,
        )

    chunk, num_rows = [], 0
    for batch in batches:
        if chunk and num_rows + batch.num_rows > limit:
            yield contract_chunk(chunk)
            chunk, num_rows = [], 0
        chunk.append(batch)
        num_rows += batch.num_rows
    if chunk:
        yield contract_chunk(chunk)


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose each node's representative: the minimum among itself and its neighbours.

    Even iterations order by id, which collapses the stars that tasks have just built. Odd iterations order by
    a reseeded hash, so that even a long chain of increasing ids shrinks by a roughly constant fraction.
    """
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, leader)")
    representative = (
        F.min_by("leader", F.xxhash64("leader", F.lit(iteration)))
        if iteration % 2
        else F.min("leader")
    )
    return checkpoint(candidates.groupBy("node").agg(representative.alias("leader")))


def connected_components(
    edges: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with ``component``, the smallest node connected to it.

    Nodes with only self-loops are omitted. The graph is contracted across the cluster, in a number of
    iterations logarithmic in its size, until at most ``max_task_links`` edges remain for a single
    task to finish. See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    edges = edges.toDF("a", "b").where("a != b")
    contract = partial(_contract_to_stars, limit=max_task_links)
    schema = edges.schema
    history = []
    while True:
        edges, metrics = checkpoint_observing(
            edges.mapInArrow(contract, schema).where("a != b"), links=F.count("*")
        )
        if metrics["links"] <= max_task_links:
            break
        representatives = _choose_representatives(edges, len(history))
        history.append(representatives)
        for endpoint in "a", "b":
            edges = (
                edges.join(representatives.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = (
            edges.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct()
        )

    labels = edges.coalesce(1).mapInArrow(contract, schema).toDF("node", "component")
    for representatives in reversed(history):
        joined = representatives.join(
            labels.toDF("leader", "component"), "leader", "left"
        )
        labels = checkpoint(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    if history:
        min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
        labels = join_summary(labels, min_nodes, ["component"]).selectExpr(
            "node", "smallest AS component"
        )
    return checkpoint(labels)


def with_component(
    df: DataFrame, node_column: str, components: DataFrame, name: str
) -> DataFrame:
    """Add the component of each row's ``node_column`` as column ``name``. An isolated node is its own component."""
    return df.join(components.toDF(node_column, name), node_column, "left").withColumn(
        name, F.coalesce(name, node_column)
    )
