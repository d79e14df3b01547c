"""Two labels for the nodes of a small graph, by minimum cut.

Each node pays for a label that goes against its own evidence, and each link pays
if its ends differ. The cheapest labelling is a minimum cut between two terminals.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence


def cut_labels(evidence: Sequence[int], links: Sequence[tuple[int, int, int]]) -> list[bool]:
    """The cheapest labels; of equally cheap ones, those with the fewest ``True``.

    ``evidence[i] > 0`` is what label ``False`` costs node ``i``, and
    ``-evidence[i] > 0`` what label ``True`` costs it. ``links`` are
    ``(i, j, cost)`` for ends with different labels.
    """
    near: list[dict[int, int]] = [{} for _ in evidence]
    for a, b, cost in links:
        if a != b and cost > 0:
            near[a][b] = near[a].get(b, 0) + cost
            near[b][a] = near[b].get(a, 0) + cost
    pull = list(evidence)
    label: list[bool | None] = [None] * len(pull)
    # Evidence that outweighs all links of a node settles it, which in turn
    # becomes evidence for its neighbours. Few nodes are left for the flow.
    waiting = deque(range(len(pull)))
    while waiting:
        i = waiting.popleft()
        if label[i] is not None:
            continue
        held = sum(near[i].values())
        if pull[i] > held or pull[i] <= -held:
            label[i] = pull[i] > held
            for j, cost in near[i].items():
                pull[j] += cost if label[i] else -cost
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    left = [i for i, known in enumerate(label) if known is None]
    if left:
        kept = _source_side(pull, near, left)
        for i in left:
            label[i] = i in kept
    return label


def _source_side(pull: list[int], near: list[dict[int, int]], nodes: list[int]) -> set[int]:
    """Nodes on the source's side after a maximum flow along shortest paths."""
    source, sink = -1, -2
    spare = {i: dict(near[i]) for i in nodes}
    spare[source] = {i: pull[i] for i in nodes if pull[i] > 0}
    spare[sink] = {}
    for i in nodes:
        if pull[i] > 0:
            spare[i][source] = 0
        elif pull[i] < 0:
            spare[i][sink] = -pull[i]
            spare[sink][i] = 0
    while True:
        depth = {source: 0}
        line = deque([source])
        while line:
            i = line.popleft()
            for j, room in spare[i].items():
                if room > 0 and j not in depth:
                    depth[j] = depth[i] + 1
                    line.append(j)
        if sink not in depth:
            return set(depth) - {source}
        ways = {i: iter(list(spare[i])) for i in depth}
        path = [source]
        while path:
            here = path[-1]
            if here == sink:
                steps = list(zip(path, path[1:]))
                flow = min(spare[a][b] for a, b in steps)
                for a, b in steps:
                    spare[a][b] -= flow
                    spare[b][a] += flow
                # Go back to where the path is now full.
                full = next(k for k, (a, b) in enumerate(steps) if spare[a][b] == 0)
                del path[full + 1:]
                continue
            for step in ways[here]:
                if spare[here][step] > 0 and depth.get(step) == depth[here] + 1:
                    path.append(step)
                    break
            else:
                path.pop()
