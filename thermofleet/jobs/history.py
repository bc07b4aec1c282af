"""Query a deployment's readings without a full scan in every cycle."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.deployment import CYCLES_PER_DAY, Deployment
from thermofleet.functions.expressions import ColumnOrName
from thermofleet.functions.times import (
    single_date_range,
    floor_hour,
    moment,
    tumbling_hour,
)
from thermofleet.operators import hours, readings
from thermofleet.operators.pruning import covering_date_ranges
from thermofleet.session import materialize_lookup
from thermofleet.sources.storage import Table, Commit

# Each load appends partial aggregates to the rollups. They are merged after this many commits.
MAX_PIECES = 96


class History:
    """A view over the reading store and its rollups: hourly aggregates and per-sensor totals.

    Data not yet rolled up is read from the store, so results are correct even if a rollup is
    stale. Falls back to the raw input until the store exists.
    """

    def __init__(
        self, deployment: Deployment, sensors: DataFrame | None = None
    ) -> None:
        """If `sensors` is given, filter to those sensors before any aggregation."""
        self._deployment = deployment
        self._sensors = sensors
        self._store = deployment.table("reading_store")
        self._hours = _Rollup(
            deployment.table("reading_hours"), self._store, hours.merge
        )
        self._totals = _Rollup(
            deployment.table("reading_totals"), self._store, hours.per_sensor
        )

    def roll_up(self, max_lag: int = 0) -> None:
        """Update each rollup that is more than `max_lag` commits behind the store."""
        if len(self._hours.pending()) > max_lag:
            self._hours.extend(self._hourly_parts)
        if len(self._totals.pending()) > max_lag:
            self._totals.extend(self._total_parts)
        if not self._totals.pending() and len(self._store.changes()) > CYCLES_PER_DAY:
            self._store.compact()

    def per_sensor(self) -> DataFrame:
        """Return each sensor's reading count and latest reading."""
        return hours.per_sensor(self._chosen(self._total_parts()))

    def hourly(self, as_of: datetime | None = None) -> DataFrame:
        """Return hourly aggregates of the readings, up to `as_of` if given."""
        if not self._hours.is_begun():
            stored = self._chosen(self._deployment.current("reading_store"))
            return hours.summarise(readings.until(stored, as_of) if as_of else stored)
        summary = self._chosen(self._hourly_parts())
        if not self._hours.is_in_one_piece():
            summary = hours.merge(summary)
        if as_of is None:
            return summary
        current_hour = floor_hour(moment(as_of))
        day_readings = readings.until(
            self._chosen(self._store.read(dates=single_date_range(as_of))), as_of
        )
        current_hour_summary = hours.summarise(
            day_readings.where(F.col("ts") >= current_hour)
        )
        return summary.where(F.col("hour_start") < current_hour).unionByName(
            current_hour_summary
        )

    def in_hours_of(self, lookup_times: DataFrame, time: ColumnOrName) -> DataFrame:
        """Return stored readings that match a row of `lookup_times` on sensor and clock hour."""
        sensor_hours = lookup_times.select(
            "device_id", floor_hour(time).alias("hour_start")
        )
        sensor_hours = materialize_lookup(sensor_hours.distinct())
        return (
            self._store.read(
                dates=covering_date_ranges(sensor_hours.select("hour_start"))
            )
            .withColumn("hour_start", tumbling_hour("ts"))
            .join(sensor_hours, hours.SENSOR_HOUR, "left_semi")
        )

    def edges(self) -> DataFrame:
        """Return a superset of the first and last readings of every sensor-hour."""
        return hours.edges(self._chosen(self._hourly_parts()))

    def around(self, lookup_times: DataFrame, time: ColumnOrName) -> DataFrame:
        """Return a superset of the nearest readings before and after each lookup time.

        The result may contain duplicates.
        """
        if self._hours.is_begun():
            same_hour_readings = self.in_hours_of(lookup_times, time)
            return same_hour_readings.unionByName(
                self.edges(), allowMissingColumns=True
            )
        return self._stored_or_raw()

    def sensors(self) -> DataFrame:
        """Return the IDs of sensors with at least one reading."""
        timestamped = self._chosen(self._stored_or_raw()).where("ts IS NOT NULL")
        return timestamped.select("device_id").distinct()

    def latest(self) -> DataFrame:
        """Return the `ts` and `temp` of each sensor's latest reading."""
        if not self._store.writes():
            return readings.latest(self._chosen(self._deployment.inputs["readings"]))
        return self.per_sensor().selectExpr(
            "device_id", "latest_ts AS ts", "latest_temp AS temp"
        )

    def _stored_or_raw(self) -> DataFrame:
        return (
            self._store.read()
            if self._store.writes()
            else self._deployment.inputs["readings"]
        )

    def _chosen(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._sensors is None
            else df.join(self._sensors, "device_id", "left_semi")
        )

    def _hourly_parts(self) -> DataFrame:
        if self._hours.is_begun():
            return self._hours.parts()
        return hours.to_partial_aggregates(self._deployment.current("reading_store"))

    def _total_parts(self) -> DataFrame:
        return self._totals.parts() if self._totals.is_begun() else self._hourly_parts()


@dataclass(frozen=True)
class _Rollup:
    """An aggregate table whose commits are labelled with the last store commit they include."""

    table: Table
    store: Table
    merge: Callable[[DataFrame], DataFrame]

    def pending(self) -> list[Commit]:
        """Return live store commits with rows not yet rolled up. Compaction adds no new rows."""
        high_water_mark = max(
            (int(c.label) for c in self.table.writes() if c.label), default=0
        )
        return [
            c
            for c in self.store.live_writes()
            if c.number - (c.kind == "merged") > high_water_mark
        ]

    def is_begun(self) -> bool:
        """Return whether the rollup can be updated incrementally. Store rewrites invalidate it."""
        pending = self.pending()
        return pending != self.store.live_writes() and all(
            c.kind == "change" for c in pending
        )

    def is_in_one_piece(self) -> bool:
        """Return whether all partial aggregates are merged. Compaction only concatenates them."""
        first_commit, *later_commits = self.table.live_writes()
        return bool(first_commit.label) and not later_commits and not self.pending()

    def parts(self) -> DataFrame:
        rolled_up = self.table.read()
        return rolled_up.union(self._new_parts().select(rolled_up.columns))

    def extend(self, get_all_partials: Callable[[], DataFrame]) -> None:
        label = str(self.pending()[-1].number)
        if self.is_begun() and len(self.table.live_writes()) < MAX_PIECES:
            self.table.add(self.merge(self._new_parts()), label)
        else:
            self.table.replace(self.merge(get_all_partials()), label)

    def _new_parts(self) -> DataFrame:
        return hours.to_partial_aggregates(self.store.read_writes(self.pending()))
