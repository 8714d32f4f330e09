"""Brute-force reference implementations of the graph and distance operators."""

import math
from collections.abc import Callable, Hashable, Sequence


def distance_km(point1: tuple[float, float], point2: tuple[float, float]) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (point1, point2)
    )
    cos_product = math.cos(lat1) * math.cos(lat2)
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + cos_product * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(haversine)))


def is_valid_position(latitude: float | None, longitude: float | None) -> bool:
    in_bounds = (
        latitude is not None
        and longitude is not None
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )
    return in_bounds and (latitude, longitude) != (0, 0)


def groups(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> list[set]:
    """Find connected components by testing every pair of nodes."""
    components: list[set] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, member) for member in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components
