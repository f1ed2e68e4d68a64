"""Min-cost flow solver for source mixing: allocate groups of documents to each source's token quota."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping, Sequence

STEPS_PER_PASS = 16

Path = list[tuple[str, str, int]]


def allocate_tokens(
    sizes: Mapping[str, int],
    pattern_sources: Mapping[str, Sequence[str]],
    quotas: Mapping[str, int],
    max_passes: int,
) -> dict[tuple[str, str], int]:
    """Return the number of tokens that each pattern allocates to each of its sources in `pattern_sources`.

    Each pattern is supplied by parallel arcs of increasing cost, each with a capacity of 1/16 of a pass over its
    tokens, so repetition has a convex cost. Zero-cost arcs connect it to its sources, which are capped at their quotas.
    Only the first arc of a path has a cost, so successive shortest paths reduces to opening these arcs in cost order
    and pushing as much flow as possible through each. The result is a minimum-cost maximum flow for any costs that
    increase from step to step. Ties go to the pattern and source that are listed first.
    """
    network = _ResidualNetwork(pattern_sources, quotas)
    allocated = dict.fromkeys(sizes, 0)
    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            allocated[pattern] += network.push(
                pattern, size * step // STEPS_PER_PASS - allocated[pattern]
            )
    return {
        (pattern, source): tokens
        for source, inflows in network.flow.items()
        for pattern, tokens in inflows.items()
    }


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(
        self, pattern_sources: Mapping[str, Sequence[str]], quotas: Mapping[str, int]
    ) -> None:
        self.flow: dict[str, dict[str, int]] = defaultdict(dict)
        self._members = pattern_sources
        self._unfilled = dict(quotas)
        self._dead_ends: set[str] = set()

    def push(self, pattern: str, tokens: int) -> int:
        """Push up to `tokens` from a pattern, rerouting other patterns' flow if needed. Return the amount pushed."""
        remaining = tokens
        while remaining and (path := self._path(pattern)):
            end_source = path[0][1]
            bottleneck = min(
                remaining,
                self._unfilled[end_source],
                *(
                    self.flow[source][supplier]
                    for supplier, source, sign in path
                    if sign < 0
                ),
            )
            for supplier, source, sign in path:
                self.flow[source][supplier] = (
                    self.flow[source].get(supplier, 0) + sign * bottleneck
                )
                if not self.flow[source][supplier]:
                    del self.flow[source][supplier]
            self._unfilled[end_source] -= bottleneck
            remaining -= bottleneck
        return tokens - remaining

    def _path(self, start: str) -> Path:
        """Find an augmenting path to a source with unfilled quota, last arc first. Sign -1 marks a reverse arc."""
        paths: dict[str, Path] = {start: []}
        queue, visited = deque([start]), set()
        while queue:
            pattern = queue.popleft()
            for source in self._members[pattern]:
                if self._unfilled[source]:
                    return [(pattern, source, 1), *paths[pattern]]
            for source in self._members[pattern]:
                if source not in visited and source not in self._dead_ends:
                    visited.add(source)
                    for supplier in [
                        supplier
                        for supplier in self.flow[source]
                        if supplier not in paths
                    ]:
                        paths[supplier] = [
                            (supplier, source, -1),
                            (pattern, source, 1),
                            *paths[pattern],
                        ]
                        queue.append(supplier)
        self._dead_ends |= visited
        return []
