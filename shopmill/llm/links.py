"""Group linked documents into connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopmill.llm.tasks import Columns, map_batches
from shopmill.operators.components import connected_components
from shopmill.session import ScratchTables

EDGES_PER_TASK = 500_000


def find_id_components(
    scratch: ScratchTables, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Run ``connected_components`` on an edge list of id pairs, in fewer distributed iterations.

    Each task first contracts its bounded partition of edges into stars with the same connectivity.
    """
    edges = scratch.store(edges.toDF("one", "other").where("one != other"))
    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    stars = map_batches(
        edges.repartition(n_partitions), "node long, root long", _contract_to_stars
    )
    return connected_components(stars)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    pairs = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not pairs:
        return
    ids, edges = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield ids, ids[roots]
