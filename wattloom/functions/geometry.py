"""Planar geometry on polygon rings, represented as arrays of ``(x, y)`` structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    exists,
    forall,
    get,
    greatest,
    hypot,
    least,
    lit,
    size,
    struct,
    try_element_at,
    when,
    zip_with,
)

from wattloom.functions.numbers import is_finite

# Allows for floating-point error in points on a diagonal edge; the tolerance is far below a millimetre.
EDGE_TOLERANCE_DEGREES = 1e-12


def close_ring(ring: Column) -> Column:
    """Append the ring's first point unless the ring is already closed."""
    is_closed = get(ring, 0).eqNullSafe(try_element_at(ring, lit(-1)))
    return when(is_closed, ring).otherwise(concat(ring, F.slice(ring, 1, 1)))


def is_valid_ring(ring: Column) -> Column:
    """Check whether a closed ring has at least three points, all with finite coordinates."""
    all_finite = forall(
        ring, lambda point: is_finite(point["x"]) & is_finite(point["y"])
    )
    return coalesce((size(ring) >= 3) & all_finite, lit(False))


def ring_edges(ring: Column) -> Column:
    """Return the edges of a closed ring as ``(x1, y1, x2, y2)`` structs."""
    num_edges = greatest(size(ring) - 1, lit(0))
    return zip_with(
        F.slice(ring, 1, num_edges),
        F.slice(ring, 2, num_edges),
        lambda a, b: struct(
            a["x"].alias("x1"),
            a["y"].alias("y1"),
            b["x"].alias("x2"),
            b["y"].alias("y2"),
        ),
    )


def covers(edges: Column, x: Column, y: Column) -> Column:
    """Check whether a point is on a polygon's boundary or inside it, using ray casting (even-odd rule).

    Edges whose y range does not include the point may be omitted.
    """

    def cross_product(edge: Column) -> Column:
        return (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (x - edge.x1)

    def is_on_edge(edge: Column) -> Column:
        return (
            y.between(least(edge.y1, edge.y2), greatest(edge.y1, edge.y2))
            & x.between(least(edge.x1, edge.x2), greatest(edge.x1, edge.x2))
            & (
                F.abs(cross_product(edge))
                <= EDGE_TOLERANCE_DEGREES * hypot(edge.x2 - edge.x1, edge.y2 - edge.y1)
            )
        )

    def crosses_eastward_ray(edge: Column) -> Column:
        return ((edge.y1 > y) != (edge.y2 > y)) & (
            (cross_product(edge) > 0) == (edge.y2 > edge.y1)
        )

    return (size(F.filter(edges, crosses_eastward_ray)) % 2 == 1) | exists(
        edges, is_on_edge
    )
