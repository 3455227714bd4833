"""Minimum-cost binary labelling of a small graph via maximum flow (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut, choosing the smallest source side on ties.

    A positive terminal capacity is an edge from the source to the node; a negative one is an edge from the node to the
    sink. An edge ``(a, b, capacity)`` gives the cost of separating two nodes. Each iteration runs a breadth-first
    search from all nodes with residual capacity from the source and augments every path it finds to the sink. The
    nodes reached in the final iteration form the source side.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    def augment_path(end: int, parents: dict[int, int | None]) -> int:
        path, start, flow = [], end, -excess[end]
        while flow and (parent := parents[start]) is not None:
            path.append((parent, start))
            start, flow = parent, min(flow, residual[parent][start])
        flow = flow and min(flow, excess[start])
        for a, b in path:
            residual[a][b] -= flow
            residual[b][a] += flow
        excess[start] -= flow
        excess[end] += flow
        return flow

    while True:
        queue = [node for node, amount in enumerate(excess) if amount > 0]
        parents, pushed_flow = dict.fromkeys(queue), 0
        for node in queue:
            if excess[node] < 0:
                pushed_flow += augment_path(node, parents)
            if excess[node] >= 0:
                unvisited = [
                    neighbor
                    for neighbor, remaining in residual[node].items()
                    if remaining > 0 and neighbor not in parents
                ]
                parents.update(dict.fromkeys(unvisited, node))
                queue += unvisited
        if not pushed_flow:
            return [node in parents for node in range(len(excess))]
