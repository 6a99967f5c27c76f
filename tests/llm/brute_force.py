"""Brute-force reference implementations of the operators, not intended to scale."""

import re
from fractions import Fraction
from itertools import combinations


def lowest_in_reach(edges) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None, n: int) -> frozenset:
    words = tuple(re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()))
    return frozenset(
        words[i : i + n] for i in range(max(len(words) - n + 1, bool(words)))
    )


def similar(
    sets: dict[int, frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if x & y and len(x & y) >= threshold * len(x | y)
    }
