"""Run one iteration of PageRank or label propagation on a block of nodes inside a task.

Each edge is stored in the blocks of both its endpoints, so messages need no node ids. They carry only one value
per sending node, ordered by local index.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from citelake.functions.payloads import deserialize_arrays, serialize_arrays
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

MESSAGE_SCHEMA = "block int, peer int, payload binary"


class GraphBlock:
    """A graph partition. Node ``n`` belongs to block ``n % blocks``, where its local index is ``n // blocks``.

    ``table`` has one row per ``peer`` block, with the sorted edges to it in ``links``. From high bits to low, an edge
    packs the remote node's index (32 bits), the local node's index (31 bits) and a flag set if the local node is cited.
    """

    def __init__(self, table: pa.Table, blocks: int, undirected: bool):
        self._number = table["block"][0].as_py()
        edges_by_peer = {
            peer.as_py(): edges.values.to_numpy()
            for peer, edges in zip(table["peer"], table["links"])
        }
        self._outgoing, self._incoming = (
            {
                peer: edges if undirected else edges[(edges & 1) == is_cited]
                for peer, edges in sorted(edges_by_peer.items())
            }
            for is_cited in (0, 1)
        )
        self.size = 1 + max(
            int(_local_endpoints(edges).max()) for edges in edges_by_peer.values()
        )
        self.nodes = np.arange(self.size) * blocks + self._number
        self.receivers = _local_endpoints(np.concatenate([*self._incoming.values()]))

    def in_degrees(self) -> np.ndarray:
        return np.bincount(self.receivers, minlength=self.size)

    def out_degrees(self) -> np.ndarray:
        return np.bincount(
            _local_endpoints(np.concatenate([*self._outgoing.values()])),
            minlength=self.size,
        )

    def send(self, values: np.ndarray) -> pa.Table:
        """Build one message per peer block, containing the values of the nodes with edges to that block."""
        senders_per_peer = (
            np.sort(_local_endpoints(edges)) for edges in self._outgoing.values()
        )
        payloads = [
            serialize_arrays(values=values[senders[_run_start_mask(senders)]])
            for senders in senders_per_peer
        ]
        peers = np.fromiter(self._outgoing, np.int32)
        return pa.table(
            {
                "block": peers,
                "peer": np.full_like(peers, self._number),
                "payload": payloads,
            }
        )

    def receive(self, messages: pa.Table) -> np.ndarray:
        """Return the value received on each incoming edge, aligned with ``receivers``."""
        payloads = dict(zip(messages["peer"].to_pylist(), messages["payload"]))
        return np.concatenate(
            [
                deserialize_arrays(payloads[peer])["values"][
                    np.cumsum(_run_start_mask(edges >> 32)) - 1
                ]
                for peer, edges in self._incoming.items()
            ]
        )


@dataclass(frozen=True)
class PageRank:
    """Each node distributes its rank evenly among the nodes it cites."""

    reset: float
    undirected = False
    value_type = "double"

    def initial(self, block: GraphBlock) -> np.ndarray:
        return np.ones(block.size)

    def passed_on(self, block: GraphBlock, values: np.ndarray) -> np.ndarray:
        return values / np.maximum(block.out_degrees(), 1)

    def updated(self, block: GraphBlock, received: np.ndarray) -> np.ndarray:
        return self.reset + (1 - self.reset) * np.bincount(
            block.receivers, received, block.size
        )


@dataclass(frozen=True)
class Voting:
    """Each node adopts its neighbours' most frequent label, the lowest on a tie. Labels are below ``node_count``."""

    node_count: int
    undirected = True
    value_type = "bigint"

    def initial(self, block: GraphBlock) -> np.ndarray:
        return block.nodes

    def passed_on(self, block: GraphBlock, values: np.ndarray) -> np.ndarray:
        return values

    def updated(self, block: GraphBlock, received: np.ndarray) -> np.ndarray:
        votes = block.receivers * self.node_count + received
        votes.sort()
        run_starts = np.flatnonzero(_run_start_mask(votes))
        receivers, scores = np.divmod(votes[run_starts], self.node_count)
        scores -= np.diff(run_starts, append=len(votes)) * self.node_count
        labels = block.nodes.copy()
        np.minimum.at(labels, receivers, scores)
        return labels % self.node_count


def _local_endpoints(edges: np.ndarray) -> np.ndarray:
    return (edges & 0xFFFFFFFF) >> 1


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start
