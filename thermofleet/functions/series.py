"""Transformations on Arrow tables of readings, used by `operators.shards` tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def one_per_time(rows: pa.Table, arrival: str) -> pa.Table:
    """Deduplicate by sensor and timestamp, keeping the first row in `seq` order.

    `arrival` is the sort direction for `seq`: "ascending" or "descending".
    """
    rows = _sort_by_time(rows, arrival)
    return rows.filter(_differs_from_previous(rows, "device_id", "ts"))


def without_copies(rows: pa.Table) -> pa.Table:
    """Deduplicate by sensor, timestamp and `seq`, in arrival order within each timestamp."""
    rows = _sort_by_time(rows, "ascending")
    return rows.filter(_differs_from_previous(rows, "device_id", "ts", "seq"))


def flag_duplicates(rows: pa.Table) -> pa.Table:
    """Deduplicate rows and replace `temp` with a `repeats` flag.

    `repeats` indicates whether `temp` matches the first row for the same sensor and timestamp.
    It is null for that first row.
    """
    rows = without_copies(rows)
    is_first = _differs_from_previous(rows, "device_id", "ts")
    first_temp = rows["temp"].take(np.flatnonzero(is_first)[np.cumsum(is_first) - 1])
    repeats = pa.array(_null_safe_equal(rows["temp"], first_temp), mask=is_first)
    return rows.drop_columns("temp").append_column("repeats", repeats)


def by_sensor(rows: pa.Table) -> pa.Table:
    """Cluster rows by sensor to improve compression, preserving order within each sensor."""
    sensor_idx = pc.index_in(rows["device_id"], pc.unique(rows["device_id"]))
    return rows.take(pc.sort_indices(sensor_idx))


def with_adjacent(
    readings: pa.Table, moments: Iterable[pa.Table], time: str
) -> Iterator[pa.Table]:
    """As-of join `moments` to each sensor's last reading at or before `time` and first after it."""
    sensors = pc.unique(readings["device_id"])
    timestamps = np.unique(readings["ts"].to_numpy())
    stride = len(timestamps) + 1

    def encode_keys(rows: pa.Table, ts_col: str) -> np.ndarray:
        sensor_idx = (
            pc.index_in(rows["device_id"], sensors).fill_null(-1).cast(pa.int64())
        )
        return sensor_idx.to_numpy() * stride + np.searchsorted(
            timestamps, rows[ts_col].to_numpy(), "right"
        )

    reading_keys, row_indices = np.unique(
        encode_keys(readings, "ts"), return_index=True
    )
    values = [
        readings[name].take(row_indices).combine_chunks() for name in ("ts", "temp")
    ]
    values = pa.StructArray.from_arrays(values, ["ts", "temp"])
    # Indices just past either end hit the -2 sentinel, which matches no sensor (unknown ones are -1).
    sensor_indices = np.append(reading_keys // stride, -2)
    for rows in moments:
        lookup_keys = encode_keys(rows, time)
        next_indices = np.searchsorted(reading_keys, lookup_keys, "right")
        for name, indices in (("before", next_indices - 1), ("after", next_indices)):
            matched_indices = pa.array(
                indices, mask=sensor_indices[indices] != lookup_keys // stride
            )
            rows = rows.append_column(name, values.take(matched_indices))
        yield rows


def _sort_by_time(rows: pa.Table, arrival: str) -> pa.Table:
    sensor_idx = pc.index_in(rows["device_id"], pc.unique(rows["device_id"]))
    keys = pa.table(
        {"sensor": sensor_idx, "ts": rows["ts"], "seq": rows["seq"]}
    ).combine_chunks()
    sort_order = [("sensor", "ascending"), ("ts", "ascending"), ("seq", arrival)]
    return rows.take(pc.sort_indices(keys, sort_order))


def _differs_from_previous(rows: pa.Table, *columns: str) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any of the given columns."""
    changed = np.arange(len(rows)) == 0
    for column in columns:
        changed[1:] |= ~_null_safe_equal(rows[column][1:], rows[column][:-1])
    return changed


def _null_safe_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(left.is_null(), right.is_null())
    return np.asarray(pc.coalesce(pc.equal(left, right), both_null), dtype=bool)
