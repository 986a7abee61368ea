"""Community detection on many small graphs in parallel."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MAX_NODES = 2000


def detect_communities(edges: DataFrame, graph_col: str) -> DataFrame:
    """Return each ``node`` that has an edge and its ``community``, labelled by its minimum node.

    ``edges`` has string columns ``source`` and ``target``, plus a ``weight``. Communities are
    merged greedily while modularity increases (Clauset, Newman and Moore, 2004). Each ``graph_col``
    group runs in a single task, so one with more than ``MAX_NODES`` linked nodes raises an error.
    """

    # Nested so that it is serialized with the task and executors don't need this package installed.
    def merge_greedily(pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(
            pd.concat([pdf["source"], pdf["target"]]), sort=True
        )
        if len(nodes) > MAX_NODES:
            raise ValueError(
                f"{graph_col} {pdf[graph_col].iloc[0]} has {len(nodes)} linked nodes"
            )
        weights = np.zeros((len(nodes), len(nodes)))
        np.add.at(weights, tuple(endpoints.reshape(2, -1)), pdf["weight"].to_numpy())
        weights += weights.T
        strength = weights.sum(axis=0)
        gain = weights - np.outer(strength, strength) / strength.sum()
        np.fill_diagonal(gain, -np.inf)
        community = np.arange(len(nodes))
        while gain.max() > 0:
            dst, src = sorted(np.unravel_index(gain.argmax(), gain.shape))
            gain[dst] = gain[:, dst] = gain[dst] + gain[src]
            gain[src] = gain[:, src] = -np.inf
            community[community == src] = dst
        return pd.DataFrame({"node": nodes, "community": nodes[community]})

    return edges.groupBy(graph_col).applyInPandas(
        merge_greedily, "node string, community string"
    )
