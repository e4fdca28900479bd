"""Column expressions shared by the jobs."""

from lodestar.functions.geometry import distances_to_all, nearest, nearest_with_squared
from lodestar.functions.parsing import edge_fields, id_list, is_finite, point_fields, strict_double, strict_long

__all__ = [
    "distances_to_all", "nearest", "nearest_with_squared",
    "edge_fields", "id_list", "is_finite", "point_fields", "strict_double", "strict_long",
]
