"""Binary labelling of a small graph by a minimum cut.

The reduction is from Greig, Porteous and Seheult, "Exact Maximum A Posteriori Estimation for Binary Images" (1989).
"""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_partition(
    source: Sequence[int], sink: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the source side of a minimum cut, breaking ties by the smallest source side.

    ``source`` and ``sink`` hold each node's terminal capacities, and ``edges`` are undirected (u, v, capacity) tuples.
    Maximum flow is computed with shortest augmenting paths. Nodes reachable from a node whose excess cannot be routed
    are permanently on the source side, so later searches skip them and long chains take linear time.
    """
    excess = [inflow - outflow for inflow, outflow in zip(source, sink)]
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, residual, excess, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side


def _find_augmenting_path(
    start: int, residual: list[dict[int, int]], excess: list[int], excluded: list[bool]
) -> tuple[int | None, dict[int, int]]:
    """Run a BFS and return the nearest node with remaining sink capacity (or None) and the predecessor map."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            return node, predecessors
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in predecessors
                and not excluded[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return None, predecessors
