"""Geometry expressions: great-circle distances and planar point-in-polygon tests.

Angles are in degrees on input.  The polygon test is exact on the double values and has
no division, so it cannot raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used for the kinematics distance, in kilometres.
KINEMATICS_RADIUS_KM = 6372.795
# Earth radius used for the 3-D step distance, in metres.
STEP_RADIUS_M = 6371000.0
# Metres per foot.
FOOT_M = 0.3048


def haversine_term(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The haversine term ``a`` between two points, capped at 1; null when a point is missing."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2) - F.radians(lat1)
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Cap rounding overshoot at 1; a missing point keeps the term null (least() would skip it).
    return F.when(a > 1.0, F.lit(1.0)).otherwise(a)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km as used for speeds: ``R * 2 * asin(sqrt(a))``."""
    return F.lit(KINEMATICS_RADIUS_KM) * 2 * F.asin(F.sqrt(haversine_term(lat1, lon1, lat2, lon2)))


def ground_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Ground distance in metres: ``R * 2 * atan2(sqrt(a), sqrt(1 - a))``."""
    a = haversine_term(lat1, lon1, lat2, lon2)
    return F.lit(STEP_RADIUS_M) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def ring_edges(rings: Column) -> Column:
    """All edges ``(x1, y1, x2, y2)`` of all rings of a polygon."""
    return F.flatten(F.transform(rings, lambda r: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(r) - 1, F.lit(1))),
        lambda i: F.struct(
            F.element_at(r, i)["x"].alias("x1"), F.element_at(r, i)["y"].alias("y1"),
            F.element_at(r, i + 1)["x"].alias("x2"), F.element_at(r, i + 1)["y"].alias("y2"),
        ))))


def covers(edges: Column, x: Column, y: Column) -> Column:
    """True when the polygon with these edges covers point ``(x, y)``, boundary included.

    A point on any edge or vertex is covered; otherwise it is covered when a ray to the
    right crosses an odd number of edges (even-odd rule over all rings, so the inside of
    a hole is not covered).
    """
    def cross(e):
        return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])

    def on_edge(e):
        return ((cross(e) == 0)
                & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
                & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"])))

    def crosses(e):
        return ((e["y1"] > y) != (e["y2"] > y)) & ((cross(e) > 0) == (e["y2"] > e["y1"]))

    return F.exists(edges, on_edge) | (F.size(F.filter(edges, crosses)) % 2 == 1)
