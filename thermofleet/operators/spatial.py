"""Exact k-nearest-neighbour and radius searches from sites to stations, without a cross join.

Stations are indexed in a tree of nested cubes around the unit sphere, and a cube is subdivided
only if it holds too many stations. All sites traverse the tree together, with one equi-join per
level, pruning cubes by their distance bounds. A site visits only a few cubes per level regardless
of the local station density, and neither table has to fit in memory.

Both tables need `lat`, `lon` and `scope` columns. A site only matches stations in the same scope.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from thermofleet.operators.ordering import top_n_per_key
from thermofleet.session import materialize, task_count

# Each level splits every axis into 2^3 parts; cubes at the deepest level are a centimetre wide.
BITS_PER_LEVEL = 3
LEVELS = 10
CROWDED_ABOVE = 32
BROADCAST_NODES = 200_000
SALTS = 32
# Floating-point tolerance for distance bounds on the unit sphere.
SLACK = 1e-12

_SEARCH = ("device_id", "scope")
_BOX = [f"{axis}_{bound}" for axis in "xyz" for bound in ("min", "max")]


def nearest(sites: DataFrame, stations: DataFrame, count: int) -> DataFrame:
    """Return each site's `count` nearest stations with `station_rank`; lower `pos` breaks ties."""
    search_window = Window.partitionBy(*_SEARCH)
    running_window = search_window.orderBy("farthest").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def prune(nodes: DataFrame) -> DataFrame:
        # The smallest radius guaranteed to contain at least `count` stations.
        search_radius = F.min(
            F.when(F.col("certain") >= count, F.col("farthest"))
        ).over(search_window)
        return (
            nodes.withColumn("certain", F.sum("n_stations").over(running_window))
            .withColumn("enough", search_radius)
            .where(f"enough IS NULL OR closest <= enough + {SLACK}")
        )

    candidates = top_n_per_key(stations, ["scope", "lat", "lon"], ["pos"], count)
    matches = _search_tree(sites, candidates, prune)
    return top_n_per_key(
        matches, _SEARCH, ["distance_km", "pos"], count, "station_rank"
    )


def within(sites: DataFrame, stations: DataFrame, radius_km: float) -> DataFrame:
    """Return all site-station pairs that are at most `radius_km` apart."""
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    matches = _search_tree(
        sites, stations, lambda nodes: nodes.where(F.col("closest") <= chord + SLACK)
    )
    return matches.where(F.col("distance_km") <= radius_km)


def _search_tree(
    sites: DataFrame, stations: DataFrame, prune: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the stations left after pruning for each site, with their columns and `distance_km`."""
    tree = materialize(_build_tree(stations))
    level_sizes = dict(tree.groupBy("level").count().collect()) or {1: 0}
    depth = max(level_sizes)
    site_cols = [*_SEARCH, "site_lat", "site_lon", "x", "y", "z"]
    min_offsets = [
        f"greatest({axis}_min - {axis}, {axis} - {axis}_max, 0)" for axis in "xyz"
    ]
    max_offsets = [
        f"greatest({axis} - {axis}_min, {axis}_max - {axis})" for axis in "xyz"
    ]
    frontier = sites.withColumns(unit_vector("lat", "lon")).selectExpr(
        *_SEARCH,
        "lat AS site_lat",
        "lon AS site_lon",
        *"xyz",
        f"{_cube_id_sql('0')} AS cube",
        "NULL AS station",
        "NULL AS closest",
    )
    for level in range(1, depth + 1):
        children = tree.where(f"level = {level}").selectExpr(
            "parent AS cube", "struct(*) AS child"
        )
        # Stations reached at an earlier level have a null cube and pass through unchanged.
        frontier = (
            _join_children(frontier, children, level_sizes[level])
            .where("station IS NOT NULL OR child IS NOT NULL")
            .selectExpr("*", *(f"child.{bound_col}" for bound_col in _BOX))
            .selectExpr(
                *site_cols,
                "child.cube",
                "coalesce(child.station, station) AS station",
                "coalesce(child.n_stations, 1) AS n_stations",
                f"IF(child IS NULL, closest, {_euclidean_norm_sql(min_offsets)}) AS closest",
                f"IF(child IS NULL, closest, {_euclidean_norm_sql(max_offsets)}) AS farthest",
            )
        )
        if level == 1:
            # Small but compute-heavy: size-based partitioning would use only one or two tasks.
            frontier = frontier.repartition(task_count(sites.sparkSession), "device_id")
        if level < depth:
            frontier = prune(frontier)
    distance = haversine_km("site_lat", "site_lon", "station.lat", "station.lon")
    return frontier.select(*_SEARCH, "station.*", distance.alias("distance_km"))


def _join_children(
    frontier: DataFrame, children: DataFrame, n_children: int
) -> DataFrame:
    """Join sites to their cubes' child nodes, handling skew when many sites share a cube.

    Small levels are broadcast. Larger ones use a salted join, replicating the children per salt.
    """
    if n_children <= BROADCAST_NODES:
        return frontier.join(F.broadcast(children), "cube", "left")
    salted = frontier.withColumn("salt", F.pmod(F.hash("device_id"), F.lit(SALTS)))
    replicated = children.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted.join(replicated, ["cube", "salt"], "left")


def _build_tree(stations: DataFrame) -> DataFrame:
    """Build the index of cube and station nodes, each with a `level`, `parent` and bounding box."""
    station = F.struct(*(name for name in stations.columns if name != "scope"))
    station_cubes = (
        stations.withColumns({"station": station, **unit_vector("lat", "lon")})
        .withColumn("level", F.expr(f"explode(sequence(1, {LEVELS}))"))
        .withColumns(
            {
                "cube": F.expr(_cube_id_sql("level")),
                "parent": F.expr(_cube_id_sql("level - 1")),
            }
        )
    )
    cubes = (
        station_cubes.groupBy("level", "parent", "cube")
        .agg(
            F.count("*").alias("n_stations"),
            *(
                F.expr(f"{bound}({axis}) AS {axis}_{bound}")
                for axis in "xyz"
                for bound in ("min", "max")
            ),
        )
        .withColumn(
            "n_in_parent", F.sum("n_stations").over(Window.partitionBy("parent"))
        )
        .where(f"level = 1 OR n_in_parent > {CROWDED_ABOVE}")
        .drop("n_in_parent")
    )
    leaf_cubes = cubes.where(f"n_stations <= {CROWDED_ABOVE} OR level = {LEVELS}")
    station_nodes = station_cubes.join(leaf_cubes, "cube", "left_semi").selectExpr(
        "level + 1 AS level",
        "cube AS parent",
        "station",
        *(f"{bound_col[0]} AS {bound_col}" for bound_col in _BOX),
    )
    return cubes.unionByName(station_nodes, allowMissingColumns=True)


def _cube_id_sql(level: str) -> str:
    """Return SQL for the id of the cube containing the row's point at the given level."""
    n_cells = f"shiftleft(1L, {BITS_PER_LEVEL} * ({level}))"
    indices = ", ".join(
        f"least(floor(({axis} + 1) / 2 * {n_cells}), {n_cells} - 1)" for axis in "xyz"
    )
    return f"concat_ws('/', {level}, {indices}, scope)"


def _euclidean_norm_sql(components: list[str]) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
