"""Plan byte transfers between shards as a minimum-cost flow, with nodes per shard rather than per document."""

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

SOURCE, SINK = "source", "sink"


class Arc(NamedTuple):
    """A directed edge that carries up to ``capacity`` units of flow at ``cost`` per unit."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


class SiteTopology(NamedTuple):
    """The site of each shard, and the positive per-byte cost of a transfer between shards at two given sites."""

    of_shard: Callable[[int], Hashable] = lambda shard: None
    cost: Callable[[Hashable, Hashable], int] = lambda origin, destination: 1 + (
        origin != destination
    )


class Transfer(NamedTuple):
    """Bytes assigned from an old shard to a new one. No data moves if ``source`` equals ``target``."""

    source: int
    target: int
    n_bytes: int


def min_cost_flow(arcs: Sequence[Arc]) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow from SOURCE to SINK. Costs must be non-negative.

    Each phase saturates all cheapest paths with the fewest arcs at once (Dinitz, 1970), so the number of phases
    scales with the number of distinct path costs rather than the number of nodes.
    """
    # Residual arc 2i is arc i, and 2i + 1 is its reverse.
    heads = [node for arc in arcs for node in (arc.head, arc.tail)]
    residual = [capacity for arc in arcs for capacity in (arc.capacity, 0)]
    out_arcs = defaultdict(list)
    for arc_id in range(len(heads)):
        out_arcs[heads[arc_id ^ 1]].append(arc_id)
    lengths = [sign * arc.cost * len(out_arcs) + 1 for arc in arcs for sign in (1, -1)]

    def compute_distances() -> dict[Hashable, int]:
        dist, queue = {SOURCE: 0}, deque([SOURCE])
        while queue:
            node = queue.popleft()
            for arc_id in out_arcs[node]:
                if residual[arc_id] and (
                    heads[arc_id] not in dist
                    or dist[node] + lengths[arc_id] < dist[heads[arc_id]]
                ):
                    dist[heads[arc_id]] = dist[node] + lengths[arc_id]
                    queue.append(heads[arc_id])
        return dist

    def push_flow(node: Hashable, limit: int) -> int:
        remaining = 0 if node == SINK else limit
        while remaining and pending_arcs[node]:
            arc_id = pending_arcs[node][-1]
            if (
                residual[arc_id]
                and distances[heads[arc_id]] == distances[node] + lengths[arc_id]
            ):
                pushed = push_flow(heads[arc_id], min(remaining, residual[arc_id]))
                residual[arc_id], residual[arc_id ^ 1], remaining = (
                    residual[arc_id] - pushed,
                    residual[arc_id ^ 1] + pushed,
                    remaining - pushed,
                )
            if remaining:
                pending_arcs[node].pop()
        return limit - remaining

    while SINK in (distances := compute_distances()):
        pending_arcs = {node: arc_ids[::-1] for node, arc_ids in out_arcs.items()}
        push_flow(SOURCE, sum(residual[arc_id] for arc_id in out_arcs[SOURCE]))
    return residual[1::2]


def _distribute_flow(
    inflows: Iterable[tuple[int, int]], outflows: Iterable[tuple[Hashable, int]]
) -> Iterator[tuple]:
    """Assign (source, bytes) inflows to (node, bytes) outflows in order, splitting an inflow when an outflow is full."""
    queue = deque(inflows)
    for node, demand in outflows:
        while demand:
            source, n_bytes = queue.popleft()
            if n_bytes > demand:
                queue.appendleft((source, n_bytes - demand))
            yield node, (source, min(n_bytes, demand))
            demand -= min(n_bytes, demand)


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    sites: SiteTopology = SiteTopology(),
) -> list[Transfer]:
    """Return the cheapest transfers that fit old shards of ``sizes`` into new, 0-indexed shards of ``capacities``.

    Bytes that stay in place cost nothing. Moved bytes are routed through hub nodes for their origin and destination
    sites, so the network grows with the number of shards rather than shard pairs. The default topology minimizes
    total bytes moved first, then cross-site bytes.
    """
    total = sum(sizes.values())
    if total > sum(capacities) or min(capacities, default=0) < 0:
        raise ValueError(
            f"{total:,} bytes do not fit into shards of the given capacities"
        )
    origins, destinations = (
        dict.fromkeys(map(sites.of_shard, shards))
        for shards in (sizes, range(len(capacities)))
    )
    arcs = [
        *(Arc(SOURCE, ("old", shard), size) for shard, size in sorted(sizes.items())),
        *(
            Arc(("old", shard), ("new", shard), total)
            for shard in sorted(sizes)
            if shard < len(capacities)
        ),
        *(
            Arc(("old", shard), ("from", sites.of_shard(shard)), total)
            for shard in sorted(sizes)
        ),
        *(
            Arc(("from", a), ("to", b), total, sites.cost(a, b))
            for a in origins
            for b in destinations
        ),
        *(
            Arc(("to", sites.of_shard(shard)), ("new", shard), total)
            for shard in range(len(capacities))
        ),
        *(
            Arc(("new", shard), SINK, capacity)
            for shard, capacity in enumerate(capacities)
        ),
    ]
    outflows = defaultdict(list)
    inflows = defaultdict(list, {("old", item[0]): [item] for item in sizes.items()})
    for arc, flow in zip(arcs, min_cost_flow(arcs)):
        if arc.tail != SOURCE:
            outflows[arc.tail].append((arc.head, flow))
    for node, node_outflows in outflows.items():
        for next_node, inflow in _distribute_flow(inflows[node], node_outflows):
            inflows[next_node].append(inflow)
    assignments = (
        (target, inflow)
        for target in range(len(capacities))
        for inflow in inflows["new", target]
    )
    return sorted(
        Transfer(source, target, n_bytes) for target, (source, n_bytes) in assignments
    )
