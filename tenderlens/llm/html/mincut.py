"""Binary labelling by a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence
from itertools import pairwise


def find_min_cut_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the source-side nodes of the minimum cut with the smallest source side.

    A positive terminal is the capacity of the node's edge from the source; a negative one is the
    capacity of its edge to the sink. ``edges`` are undirected (node, node, capacity) tuples.

    Flow is pushed from each node along shortest augmenting paths to the sink. If a search finds
    no path, every node it visited is on the source side and is skipped in later searches.
    """
    excess = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            if path := _find_augmenting_path(start, excess, residual, on_source_side):
                _augment(path, excess, residual)
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> list[int] | None:
    """Find a shortest path to a node with residual sink capacity using breadth-first search.

    If there is no such path, mark all visited nodes in ``on_source_side`` and return None.
    """
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            path = [node]
            while path[-1] != start:
                path.append(predecessors[path[-1]])
            return path[::-1]
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    for node in predecessors:
        on_source_side[node] = True
    return None


def _augment(
    path: list[int], excess: list[int], residual: list[dict[int, int]]
) -> None:
    path_edges = list(pairwise(path))
    flow = min(
        excess[path[0]], -excess[path[-1]], *(residual[u][v] for u, v in path_edges)
    )
    excess[path[0]] -= flow
    excess[path[-1]] += flow
    for tail, head in path_edges:
        residual[tail][head] -= flow
        residual[head][tail] += flow
