"""Minimum-cost binary labelling of the nodes of a small graph, solved as a minimum cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    excess: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    A node's ``excess`` is its capacity from the source, or its capacity to the sink if negative. Edges are
    undirected ``(u, v, capacity)`` tuples. Flow is pushed from each node along shortest augmenting paths to the
    nearest node with remaining sink capacity. Once there is none, all visited nodes are assigned to the source side
    and never searched again, so the work stays local on the nearly linear graph of a page.
    """
    excess, residual = list(excess), [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            predecessors, end = _find_augmenting_path(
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
) -> tuple[dict[int, int], int | None]:
    """Run BFS on the residual graph. Return the predecessor map and the first node with sink capacity, or None."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if (
                capacity
                and neighbor not in predecessors
                and not is_source_side[neighbor]
            ):
                predecessors[neighbor] = node
                if excess[neighbor] < 0:
                    return predecessors, neighbor
                queue.append(neighbor)
    return predecessors, None
