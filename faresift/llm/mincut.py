"""Binary labelling with a smoothness penalty, solved exactly as a minimum cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximises total gain minus cut edge weight.

    A positive gain is a capacity from the source and a negative one a capacity to the sink. Each
    node's supply is pushed along shortest augmenting paths to nodes with remaining demand. When no
    path remains, all nodes reachable from it are fixed on the source side and never searched again.
    """
    supply = list(gains)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    on_source_side = [False] * len(supply)

    def find_augmenting_path(start: int) -> tuple[dict[int, int], int | None]:
        predecessors, queue = {start: start}, [start]
        for node in queue:
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    if supply[neighbour] < 0:
                        return predecessors, neighbour
                    queue.append(neighbour)
        return predecessors, None

    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors, end = find_augmenting_path(start)
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path = [(predecessors[end], end)]
            while path[-1][0] != start:
                path.append((predecessors[path[-1][0]], path[-1][0]))
            flow = min(supply[start], -supply[end], *(residual[u][v] for u, v in path))
            supply[start] -= flow
            supply[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side
