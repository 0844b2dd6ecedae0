"""Compute a minimum-cost binary labelling of a small graph's nodes using max-flow/min-cut.

See Greig, Porteous and Seheult, "Exact Maximum A Posteriori Estimation for Binary Images", 1989.
"""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the node
    to the sink. Each edge ``(u, v, capacity)`` gives the cost of separating ``u`` and ``v``.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    # Once a search fails to reach the sink, no later augmenting path can pass through the nodes it visited.
    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, excess, residual, is_source_side
            )
            if end is None:
                for node in predecessors:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path)
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return is_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    is_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not is_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return neighbour, predecessors
                queue.append(neighbour)
    return None, predecessors
