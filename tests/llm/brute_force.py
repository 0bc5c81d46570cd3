"""Brute-force reference implementations of the corpus operators."""

import re
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

import numpy as np
import xxhash


def words(text: str, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text.encode().lower().decode())


def shingles(text: str, length: int) -> list[str]:
    tokens = words(text)
    return [
        " ".join(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, bool(tokens)))
    ]


def simhash(text: str, length: int = 4) -> int:
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle.encode(), 42)
            for shingle in shingles(text, length)
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def jaccard(left: set, right: set) -> float:
    overlap = len(left & right)
    return overlap / (len(left) + len(right) - overlap) if left or right else 1.0


def min_reachable_nodes(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def connected_components(values: Mapping, has_edge: Callable) -> dict:
    return min_reachable_nodes(
        values,
        (pair for pair in combinations(values, 2) if has_edge(*map(values.get, pair))),
    )
