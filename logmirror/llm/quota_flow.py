"""Allocate a budget across sources, and fill the resulting quotas from documents using minimum-cost flow.

Both steps use one aggregate per source and per membership pattern (the set of sources a document belongs to).
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


def allocate_budget(
    budget: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, redistributing any excess to the other sources until none exceeds its cap."""
    targets = dict.fromkeys(caps, 0.0)
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights,
        key=lambda source: Fraction(caps[source]) / positive_weights[source],
    ):
        target = min(
            Fraction(caps[source]),
            remaining_budget * positive_weights[source] / remaining_weight,
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def solve_quota_flow(
    sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int,
) -> dict[Source, Counter[Pattern]]:
    """Return the flow to each source from each pattern, filling ``quotas`` as far as possible with minimal repetition.

    A pattern supplies up to ``max_epochs`` times its size, over parallel arcs of ``1 / steps_per_epoch`` of its size
    whose unit cost rises with each step. This makes the cost of repetition convex. Arcs from a pattern to its sources
    have zero cost, so any augmenting path from the cheapest supply arc that still has one is a shortest path. The
    successive shortest path algorithm therefore reduces to saturating the supply arcs in order of cost.
    """
    flow: dict[Source, Counter[Pattern]] = defaultdict(Counter)
    unmet, blocked = Counter(quotas), set()
    for step in range(max_epochs * steps_per_epoch):
        for pattern, size in sizes.items():
            supply = (
                size * (step + 1) // steps_per_epoch - size * step // steps_per_epoch
            )
            while supply and (path := _augmenting_path(pattern, flow, unmet, blocked)):
                reverse_arcs = [
                    (supplier, source)
                    for (supplier, _), (_, source) in zip(path[1:], path)
                ]
                amount = min(
                    supply,
                    unmet[path[-1][1]],
                    *(flow[source][supplier] for supplier, source in reverse_arcs),
                )
                for supplier, source in path:
                    flow[source][supplier] += amount
                for supplier, source in reverse_arcs:
                    flow[source][supplier] -= amount
                supply -= amount
                unmet[path[-1][1]] -= amount
    return {source: +amounts for source, amounts in flow.items()}


def _augmenting_path(
    start: Pattern,
    flow: dict[Source, Counter[Pattern]],
    unmet: Counter[Source],
    blocked: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find an augmenting path from ``start`` to an unmet quota by breadth-first search, and return its forward arcs.

    The path continues through a saturated source by a reverse arc to a pattern that supplies it. If there is no path,
    the visited sources can never reach an unmet quota again, so they are added to ``blocked``.
    """
    paths, queue = {}, deque([(start, [])])
    while queue:
        pattern, path = queue.popleft()
        for source in pattern:
            if source not in paths and source not in blocked:
                paths[source] = [*path, (pattern, source)]
                if unmet[source]:
                    return paths[source]
                queue.extend(
                    (supplier, paths[source])
                    for supplier, amount in flow[source].items()
                    if amount
                )
    blocked.update(paths)
    return []
