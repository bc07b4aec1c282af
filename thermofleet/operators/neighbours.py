"""Exact nearest-neighbour search over time features, without comparing all pairs of hours.

The squared distance between two hours is a day-of-year term plus an hour-of-day term. This allows
two pruning steps:

1. Among the training hours at one hour of the day only the day term differs, so at most k of them
   can be neighbours. For each target day, keep the days that are among the k nearest at some hour:
   about k days, and at most 24 * k excluding ties, regardless of the length of the history.
2. A few likely candidates around a target hour give an upper bound on the distance to its k-th
   neighbour, and only the hours within that bound are ranked.

Squared distances within `TOLERANCE` are tied, and the more recent hour ranks first. Ties are
common, as the hours on either side of a target are equidistant from it, so both steps keep
candidates that tie with their cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.features import DAYS_PER_YEAR, HOURS_PER_DAY, angle_sql
from thermofleet.functions.numbers import TOLERANCE
from thermofleet.functions.times import add_hours

_ALL_HOURS = f"sequence(0, {HOURS_PER_DAY - 1})"


def find_nearest_hours(
    candidates: DataFrame, fit_keys: Sequence[str], k: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Find the k nearest training hours of every target hour.

    Args:
        candidates: One row per fit, `target_day` and training `day`, with the `target_hours` to
            predict on that day, the training day's `temps` and the fit's feature scales.
        fit_keys: The columns that identify a fit.
        k: The number of neighbours.
        carry: Passthrough columns, constant for a fit and target day.

    Returns:
        One row per fit and `target_ts`, whose `neighbours` are structs of `square` (the squared
        distance), `day`, `hour` and `temp`, nearest first.
    """
    search_keys = list(dict.fromkeys([*fit_keys, "target_day"]))
    constant_cols = [*carry, "target_hours", "scale_hour_sin", "scale_hour_cos"]
    hour_angle = angle_sql("h", HOURS_PER_DAY)
    return (
        prune_candidate_days(candidates, search_keys, k)
        .groupBy(*search_keys)
        .agg(
            F.expr("sort_array(collect_list(struct(day_term, day, temps))) AS days"),
            *(F.expr(f"first({name}) AS {name}") for name in constant_cols),
        )
        .selectExpr(
            "*",
            f"transform({_ALL_HOURS}, h -> sin({hour_angle}) / scale_hour_sin) AS sines",
            f"transform({_ALL_HOURS}, h -> cos({hour_angle}) / scale_hour_cos) AS cosines",
            f"transform({_ALL_HOURS}, h -> filter(days, d -> d.temps[h] IS NOT NULL).day_term)"
            " AS day_terms",
        )
        .selectExpr("*", "explode_outer(target_hours) AS target_hour")
        .selectExpr(
            "*",
            """zip_with(sines, cosines, (s, c) ->
                   pow(s - sines[target_hour], 2) + pow(c - cosines[target_hour], 2))
               AS hour_terms""",
        )
        .selectExpr("*", f"{_kth_distance_bound_sql(k)} + {TOLERANCE} AS bound")
        .select(
            *fit_keys,
            *carry,
            add_hours("target_day", "target_hour").alias("target_ts"),
            F.expr(f"explode(array({_nearest_within_bound(k)})) AS neighbours"),
        )
    )


def predict(neighbours: str) -> Column:
    """Return the inverse-distance weighted mean of an SQL array of neighbours.

    If there are exact matches, only those are averaged.
    """
    weight = f"""IF({neighbours}[0].square <= {TOLERANCE},
                    IF(n.square <= {TOLERANCE}, 1, 0),
                    1 / sqrt(n.square))"""
    return F.expr(
        f"""aggregate({neighbours}, 0D, (total, n) -> total + {weight} * n.temp)
            / aggregate({neighbours}, 0D, (total, n) -> total + {weight})"""
    )


def list_neighbours(knn_results: DataFrame) -> DataFrame:
    """Explode the neighbours used for each prediction into one row per target and neighbour."""
    return knn_results.selectExpr(
        "device_id", "target_ts", "posexplode(neighbours)"
    ).select(
        "device_id",
        "target_ts",
        (F.col("pos") + 1).alias("neighbour_rank"),
        add_hours("col.day", "col.hour").alias("neighbour_hour"),
        F.col("col.temp").alias("neighbour_temp"),
        F.sqrt("col.square").alias("distance"),
    )


def regress(knn_results: DataFrame) -> DataFrame:
    """Return each target's uncalibrated prediction and the temperature range of its neighbours."""
    return knn_results.withColumn("knn_temp", predict("neighbours")).selectExpr(
        "device_id",
        "target_ts",
        "lead_hours",
        "knn_temp",
        f"size(filter(neighbours, n -> n.square <= {TOLERANCE})) AS n_exact",
        "array_min(neighbours.temp) AS low_temp",
        "array_max(neighbours.temp) AS high_temp",
    )


def best_rank(window: str) -> str:
    """Build SQL for a day's minimum rank across its hours, over a running window of days."""
    ranks = (
        f"IF(temps[{hour}] IS NULL, NULL, count(temps[{hour}]) {window})"
        for hour in range(HOURS_PER_DAY)
    )
    return f"least({', '.join(ranks)})"


def prune_candidate_days(
    candidates: DataFrame,
    search_keys: Sequence[str],
    k: int,
    min_prefix: str = "scale",
    max_prefix: str = "scale",
) -> DataFrame:
    """Keep the days that rank in the top k at some hour of the day, including ties.

    If the scales are only bounded, by the columns starting with `min_prefix` and `max_prefix`,
    keep every day that could qualify.
    """
    window = f"""OVER (PARTITION BY {", ".join(search_keys)} ORDER BY day_term, day DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    min_day_term = (
        "day_term" if min_prefix == max_prefix else _day_distance_sql(max_prefix)
    )
    return (
        candidates.selectExpr("*", f"{_day_distance_sql(min_prefix)} AS day_term")
        .selectExpr("*", f"{best_rank(window)} AS best_rank")
        .selectExpr(
            "*", f"max(IF(best_rank <= {k}, day_term, NULL)) {window} AS last_useful"
        )
        .where(f"{min_day_term} <= last_useful + {TOLERANCE}")
    )


def _day_distance_sql(scale_prefix: str) -> str:
    target_angle, day_angle = (
        angle_sql(f"dayofyear({name})", DAYS_PER_YEAR) for name in ("target_day", "day")
    )
    return f"""pow((sin({target_angle}) - sin({day_angle})) / {scale_prefix}_doy_sin, 2)
               + pow((cos({target_angle}) - cos({day_angle})) / {scale_prefix}_doy_cos, 2)"""


def _kth_distance_bound_sql(k: int) -> str:
    """Build SQL for an upper bound on the squared distance to the k-th neighbour.

    Any k candidates give a valid bound. Using the nearest days at the hours around the target makes
    it tight for a regular history. The bound is infinite if too few of these candidates exist.
    """
    radius = min(max(1, k // 2), HOURS_PER_DAY // 2 - 1)
    distances = []
    for offset in range(-radius, radius + 1):
        hour = f"pmod(target_hour + {offset}, {HOURS_PER_DAY})"
        n_days = k if abs(offset) <= 1 else k // (2 * abs(offset))
        distances += [
            f"hour_terms[{hour}] + get(day_terms[{hour}], {rank})"
            for rank in range(n_days)
        ]
    distances_sql = ", ".join(
        f"coalesce({distance}, double('inf'))" for distance in distances
    )
    return f"sort_array(array({distances_sql}))[{k - 1}]"


def _nearest_within_bound(k: int) -> str:
    """Build SQL for the k nearest training hours whose squared distance is within `bound`."""
    hours = f"filter({_ALL_HOURS}, h -> hour_terms[h] + get(day_terms[h], 0) <= bound)"
    days = "filter(days, d -> hour_terms[h] + d.day_term <= bound AND d.temps[h] IS NOT NULL)"
    neighbour = """struct(hour_terms[h] + d.day_term AS square, d.day AS day, h AS hour,
                          d.temps[h] AS temp)"""
    candidates = f"sort_array(flatten(transform({hours}, h -> transform({days}, d -> {neighbour}))))"
    is_newer = "a.day > b.day OR a.day = b.day AND a.hour > b.hour"
    sorts_first = (
        f"IF(abs(a.square - b.square) <= {TOLERANCE}, {is_newer}, a.square < b.square)"
    )
    return (
        f"slice(array_sort({candidates}, (a, b) -> IF({sorts_first}, -1, 1)), 1, {k})"
    )
