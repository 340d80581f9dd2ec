"""Plan byte transfers between shards as a minimum-cost flow on a graph with a node per shard."""

import math
from collections import deque
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Transfer:
    """A transfer of ``size`` bytes from old shard ``donor`` to new shard ``receiver``, which may be the same."""

    donor: int
    receiver: int
    size: int


def plan_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    zone_of: Callable[[int], Hashable] = lambda shard: 0,
    cross_zone_cost: int = 1,
) -> list[Transfer]:
    """Return minimum-cost transfers that assign all bytes of the old shards to the new ones, sorted by donor.

    A byte costs 0 to keep in place, 1 to move, and an extra ``cross_zone_cost`` to move across zones. Moves are
    routed through one hub per zone and one cross-zone hub, so the graph is linear in the number of shards
    rather than quadratic.

    Raises:
        ValueError: If the total capacity is insufficient or any capacity is negative.
    """
    if sum(capacities) < sum(sizes) or min(capacities, default=0) < 0:
        raise ValueError(
            f"Capacities of {sum(capacities)} bytes cannot hold {sum(sizes)} bytes"
        )
    network = _FlowNetwork()
    for shard, size in enumerate(sizes):
        network.connect("source", ("old", shard), size, 0)
        network.connect(("old", shard), ("zone", zone_of(shard)), math.inf, 1)
    common_shards = range(min(len(sizes), len(capacities)))
    in_place_edges = [
        network.connect(("old", shard), ("new", shard), math.inf, 0)
        for shard in common_shards
    ]
    inbound_edges = []
    for shard, capacity in enumerate(capacities):
        inbound_edges.append(
            network.connect(("zone", zone_of(shard)), ("new", shard), math.inf, 0)
        )
        network.connect(("new", shard), "sink", capacity, 0)
    for zone in dict.fromkeys(map(zone_of, range(max(len(sizes), len(capacities))))):
        network.connect(("zone", zone), "backbone", math.inf, cross_zone_cost)
        network.connect("backbone", ("zone", zone), math.inf, 0)
    network.send_all("source", "sink")

    transfers = [
        Transfer(shard, shard, edge.flow)
        for shard, edge in enumerate(in_place_edges)
        if edge.flow
    ]
    outflow = {
        shard: size - (in_place_edges[shard].flow if shard in common_shards else 0)
        for shard, size in enumerate(sizes)
    }
    inflow = {shard: edge.flow for shard, edge in enumerate(inbound_edges)}
    transfers += _match_transfers(outflow, inflow, zone_of) + _match_transfers(
        outflow, inflow, lambda shard: "backbone"
    )
    return sorted(transfers, key=lambda transfer: (transfer.donor, transfer.receiver))


def _match_transfers(
    outflow: dict[int, int], inflow: dict[int, int], hub_of: Callable[[int], Hashable]
) -> list[Transfer]:
    """Decompose the flow through each hub into transfers, decrementing ``outflow`` and ``inflow`` in place."""
    receivers_by_hub: dict[Hashable, deque[int]] = {}
    for shard in filter(inflow.get, inflow):
        receivers_by_hub.setdefault(hub_of(shard), deque()).append(shard)
    transfers = []
    for donor in outflow:
        while outflow[donor] and (receivers := receivers_by_hub.get(hub_of(donor))):
            size = min(outflow[donor], inflow[receivers[0]])
            transfers.append(Transfer(donor, receivers[0], size))
            outflow[donor] -= size
            inflow[receivers[0]] -= size
            if not inflow[receivers[0]]:
                receivers.popleft()
    return transfers


@dataclass(eq=False)
class _Edge:
    head: Hashable
    room: float
    cost: int
    back: "_Edge | None" = None

    @property
    def flow(self) -> int:
        return self.back.room


class _FlowNetwork:
    """A residual graph, solved by repeatedly saturating all shortest augmenting paths until none remain."""

    def __init__(self) -> None:
        self._edges: dict[Hashable, list[_Edge]] = {}

    def connect(
        self, tail: Hashable, head: Hashable, capacity: float, cost: int
    ) -> _Edge:
        edge = _Edge(head, capacity, cost)
        edge.back = _Edge(tail, 0, -cost, edge)
        self._edges.setdefault(tail, []).append(edge)
        self._edges.setdefault(head, []).append(edge.back)
        return edge

    def send_all(self, source: Hashable, sink: Hashable) -> None:
        while sink in (distance := self._distances(source)):
            admissible_edges = {
                node: [
                    e
                    for e in reversed(self._edges[node])
                    if distance.get(e.head) == (cost + e.cost, hops + 1)
                ]
                for node, (cost, hops) in distance.items()
            }
            while self._push(admissible_edges, source, sink, math.inf):
                pass

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum ``(cost, hops)`` to each reachable node. Breaking ties by hops keeps paths acyclic."""
        distance = {source: (0, 0)}
        changed = {source: None}
        while changed:
            frontier, changed = changed, {}
            for node in frontier:
                cost, hops = distance[node]
                for edge in self._edges.get(node, ()):
                    if edge.room and (cost + edge.cost, hops + 1) < distance.get(
                        edge.head, (math.inf, 0)
                    ):
                        distance[edge.head], changed[edge.head] = (
                            cost + edge.cost,
                            hops + 1,
                        ), None
        return distance

    @staticmethod
    def _push(
        admissible_edges: dict[Hashable, list[_Edge]],
        source: Hashable,
        sink: Hashable,
        limit: float,
    ) -> float:
        if source == sink:
            return limit
        while admissible_edges[source]:
            edge = admissible_edges[source][-1]
            if edge.room and (
                pushed := _FlowNetwork._push(
                    admissible_edges, edge.head, sink, min(limit, edge.room)
                )
            ):
                edge.room -= pushed
                edge.back.room += pushed
                return pushed
            admissible_edges[source].pop()
        return 0
