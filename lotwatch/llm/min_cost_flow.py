"""Minimum-cost flow for small networks with integer capacities and costs."""

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Edge(NamedTuple):
    """A directed edge with a ``capacity`` and a non-negative ``cost`` per unit of flow."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_flow(edges: Sequence[Edge], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each edge in a minimum-cost maximum flow from ``source`` to ``sink``.

    Uses the primal-dual method: compute shortest distances in the residual network, saturate all
    shortest paths, and repeat. Networks with few distinct path costs need few phases.
    """
    # Arc 2i is the forward arc of edge i, and arc 2i + 1 is its reverse arc.
    heads = [endpoint for edge in edges for endpoint in (edge.head, edge.tail)]
    costs = [cost for edge in edges for cost in (edge.cost, -edge.cost)]
    residual = [capacity for edge in edges for capacity in (edge.capacity, 0)]
    out_arcs = defaultdict(list)
    for arc in range(len(heads)):
        out_arcs[heads[arc ^ 1]].append(arc)

    while True:
        # Break cost ties by hop count so the shortest-path subgraph is acyclic.
        distances, queue = {source: (0, 0)}, deque([(source, (0, 0))])
        while queue:
            node, (path_cost, hops) = queue.popleft()
            for arc in out_arcs[node] if distances[node] == (path_cost, hops) else ():
                new_distance = (path_cost + costs[arc], hops + 1)
                if residual[arc] and (
                    heads[arc] not in distances or new_distance < distances[heads[arc]]
                ):
                    distances[heads[arc]] = new_distance
                    queue.append((heads[arc], new_distance))
        if sink not in distances:
            return residual[1::2]

        admissible_arcs = {
            node: [
                arc
                for arc in out_arcs[node][::-1]
                if distances.get(heads[arc]) == (path_cost + costs[arc], hops + 1)
            ]
            for node, (path_cost, hops) in distances.items()
        }
        path = []
        while admissible_arcs[source]:
            node = heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc], residual[arc ^ 1] = (
                        residual[arc] - bottleneck,
                        residual[arc ^ 1] + bottleneck,
                    )
                path = []
            elif not admissible_arcs[node]:
                admissible_arcs[heads[path.pop() ^ 1]].pop()
            elif residual[admissible_arcs[node][-1]]:
                path.append(admissible_arcs[node][-1])
            else:
                admissible_arcs[node].pop()
