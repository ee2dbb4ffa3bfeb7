"""Connected components in plain Python."""

from collections.abc import Iterable


def find_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
