"""Tests for feed parsing and file I/O. The malformed payloads are synthetic."""

import csv
import hashlib
import json
import math
from pathlib import Path

from tests.helpers import at, make_deployment, sensor_file_path, frame, collect_sorted
from thermofleet.jobs import forecasting, installations
from thermofleet.sources import (
    bias_files,
    csv_stores,
    device_files,
    forecast_files,
    sensor_feed,
    station_feed,
)

ITEM = '{"TimeStamp": "2025-03-04 09:25:00", "CurrentTemperature": 21.5}'
EDGE_CASE_IDS = ["007", "7", "", " ", "a", "A", "../up", "तापमान" * 4, "x" * 1000]


def list_device_files(base_dir: Path, table: str, device_id: str) -> list[Path]:
    id_hash = hashlib.sha256(device_id.encode()).hexdigest()
    return sorted(base_dir.glob(f"state/{table}/write=*/name={id_hash}/part-*"))


def test_sensor_payload_parsing_is_all_or_nothing(spark):
    status_by_body = {
        None: "failed",
        " \n": "failed",
        f'{{"items": [{ITEM}, {{"Time': "malformed",
        f'{{"items": [{ITEM}]}} trailing': "malformed",
        f'{{"items": [{ITEM}]}}, {{}}': "malformed",
        f'{{"items": [{ITEM}, null]}}': "malformed",
        f'{{"items": [{ITEM}, 3]}}': "malformed",
        f'{{"items": {ITEM}}}': "malformed",
        f'[{{"items": [{ITEM}]}}]': "malformed",
        "{'items': []}": "malformed",
        '{"items": null}': "empty",
        '{"message": "busy"}': "empty",
        f'{{"items": [{ITEM}, {{"timestamp": "2025-03-04 09:30:00"}}]}}': "bad_time",
        f'{{"items": [{ITEM}, {ITEM}]}}': "ok",
    }
    payloads_df = frame(
        spark,
        "sensor_payloads",
        [(n, "a", at("10:00"), body) for n, body in enumerate(status_by_body)],
    )
    audit_rows = collect_sorted(
        sensor_feed.audit_payloads(payloads_df), "payload_id", "status"
    )
    assert [status for _, status in audit_rows] == list(status_by_body.values())
    assert collect_sorted(
        sensor_feed.scan(payloads_df), "payload_id", "pos", "rejected", "temp"
    ) == [
        (12, 0, False, 21.5),
        (12, 1, True, None),
        (13, 0, False, 21.5),
        (13, 1, False, 21.5),
    ]


def test_rejects_payloads_that_break_out_of_json_wrapper(spark):
    suffixes = ['],"x":[1', '],"x":[{}', '],"content":[{}', ']},"x":{"y":[', "]}}"]
    payloads = [
        (n, "a", at("10:00"), f'{{"items": [{ITEM}]}}{suffix}')
        for n, suffix in enumerate(suffixes)
    ]
    audit_df = sensor_feed.audit_payloads(frame(spark, "sensor_payloads", payloads))
    assert collect_sorted(audit_df, "status") == [("malformed",)] * len(suffixes)


def test_station_records_preserve_raw_field_text(spark):
    body = r"""[{"ID": 7, "STATION": "Mile 12, \"é\" \\", "Latitude": 23.10,
                 "Longitude": -1E2, "Extra": [1, {"a": 2}], "CURR_TEMP": "None", "RH": 0}]"""
    malformed = ['[{"ID": 01}]', '[{"ID": 1.}]', "[{7: 7}]", '{"ID": "a"}']
    payloads = [(n, at("10:00"), text) for n, text in enumerate([body, *malformed])]
    records_df = station_feed.records(
        station_feed.parse(frame(spark, "station_payloads", payloads))
    )
    assert collect_sorted(records_df, *station_feed.FIELDS) == [
        ("7", 'Mile 12, "é" \\', "23.10", "-1E2", None, None, "None", "0")
    ]


def test_multi_megabyte_inputs_are_not_truncated(spark):
    body = json.dumps(
        [{"ID": f"s{n}", "STATION": "x" * 50} for n in range(30_000)] + [{"RH": 1}]
    )
    parsed_df = station_feed.parse(
        frame(spark, "station_payloads", [(1, at("10:00"), body)])
    )
    assert station_feed.records(parsed_df).count() == 30_001
    csv_text = (
        'Note,TimeStamp\n"'
        + 'a""\n' * 300_000
        + '"'
        + ",2025-03-04 09:00:00\n" * 50_000
    )
    assert (
        csv_stores.scan(frame(spark, "reading_files", [("a", csv_text)])).count()
        == 50_000
    )


def test_csv_scan_resolves_columns_by_name_and_handles_quoted_fields(spark):
    first_csv = (
        '﻿Status,"TimeStamp",CurrentTemperature\r\n'
        '"two\r\nlines, ""quoted""",2025-03-04 09:00:00," 1.5"\r\n'
        "\r\n"
        ",2025-03-04 09:05:00\r\n"
        "ok,n/a,3\r\n"
        'ok,2025-03-04 09:10:00,"4'
    )
    second_csv = "Humidity,timestamp,TimeStamp\n55,x,2025-03-04T09:00:00\n"
    files_df = frame(
        spark,
        "reading_files",
        [("a", first_csv), ("b", second_csv), ("c", ""), ("d", None)],
    )
    assert collect_sorted(
        csv_stores.scan(files_df), "device_id", "ts", "temp", "humidity"
    ) == [
        ("a", at("09:00"), 1.5, None),
        ("a", at("09:05"), None, None),
        ("a", at("09:10"), 4.0, None),
        ("b", at("09:00"), None, 55.0),
    ]


def test_unterminated_quoted_field_stops_at_end_of_line(spark):
    statuses = ['"cut', "ok", '"', '"', '"a, b"', '"cut again', "ok"]
    lines = [f"2025-03-04 09:0{n}:00,{n},{status}" for n, status in enumerate(statuses)]
    csv_text = "\n".join(["TimeStamp,CurrentTemperature,Status", *lines])
    actual_df = csv_stores.scan(frame(spark, "reading_files", [("a", csv_text)]))
    assert collect_sorted(actual_df, "ts", "temp") == [
        (at(f"09:0{n}"), n) for n in range(len(statuses))
    ]


def test_error_log_numeric_fields_accept_only_json_numbers(spark):
    log = """[{"date": "NaT", "error": 9},
              {"date": "2025-03-04 09:00", "error": NaN, "local_temp": "1.5", "imd_temp": 2}]"""
    files_df = frame(
        spark, "bias_files", [("a", log), ("b", log[:-1]), ("c", "{}"), ("d", None)]
    )
    assert collect_sorted(bias_files.scan(files_df)) == [
        ("a", 1, at("09:00"), None, None, 2.0)
    ]


def test_forecast_export_is_strict_json_with_all_keys(spark, tmp_path):
    archive = [
        ("a", at("09:22"), at("11:00"), 2, 20.0, 21.0),
        ("a", at("09:22"), at("10:00"), 1, None, math.nan),
    ]
    forecasting.export_forecasts(
        make_deployment(spark, tmp_path, forecast_archive=archive)
    )
    document = json.loads(
        sensor_file_path(tmp_path, "forecast_documents", "a").read_text()
    )
    assert (document["status"], document["count"]) == ("success", 2)
    first, second = document["forecast"]
    assert (
        list(first)
        == list(second)
        == [field for _, field, _ in forecast_files.RECORD_FIELDS]
    )
    assert first["DateTime"] == "2025-03-04 10:00:00"
    assert first["Temp_KNN"] is None and first["Corrected_Temp"] is None


def test_csv_store_append_preserves_schema_and_is_idempotent(spark, tmp_path):
    csv_text = 'Status,TimeStamp,Humidity\nold,2025-03-04 09:10:00,1\n"a, ""b""",2025-03-04 09:00:00\n'
    items = [
        {"TimeStamp": "2025-03-04 09:10:00", "Humidity": 2},
        {"TimeStamp": "2025-03-04T09:20:00", "Wind": 3, "Status": "x,y"},
    ]
    body = json.dumps({"items": items})
    deployment = make_deployment(
        spark,
        tmp_path,
        reading_files=[
            ("a", csv_text + "new,2025-03-04 09:10:00,5"),
            ("b", None),
            ("c", csv_text),
        ],
        sensor_payloads=[(1, "a", at("10:00"), body), (2, "b", at("10:00"), body)],
    )
    installations.extend_csv_stores(deployment)
    assert installations.extend_csv_stores(deployment).isEmpty()

    def read_csv_rows(device_id):
        return list(
            csv.reader(
                sensor_file_path(tmp_path, "reading_files", device_id)
                .read_text()
                .splitlines()
            )
        )

    assert read_csv_rows("a") == [
        ["Status", "TimeStamp", "Humidity"],
        ['a, "b"', "2025-03-04 09:00:00", ""],
        ["new", "2025-03-04 09:10:00", "5"],
        ["x,y", "2025-03-04 09:20:00", ""],
    ]
    assert read_csv_rows("b")[0] == ["TimeStamp", "Humidity", "Wind", "Status"]
    assert not sensor_file_path(tmp_path, "reading_files", "c").exists()


def test_device_file_store_overwrites_only_changed_files(spark, tmp_path):
    base_dir = tmp_path / "a space, 100% é"
    store = device_files.DeviceFileStore(
        spark, str(base_dir / "state" / "bias_files"), "json"
    )
    store.write(
        frame(spark, "bias_files", [(device_id, "old") for device_id in EDGE_CASE_IDS])
    )
    original_inodes = {
        device_id: sensor_file_path(base_dir, "bias_files", device_id).stat().st_ino
        for device_id in EDGE_CASE_IDS
    }
    store.write(frame(spark, "bias_files", [("007", "new"), ("7", "old")]))

    expected = {
        device_id: "new\n" if device_id == "007" else "old\n"
        for device_id in EDGE_CASE_IDS
    }
    assert dict(collect_sorted(store.read())) == expected
    for device_id, body in expected.items():
        path = sensor_file_path(base_dir, "bias_files", device_id)
        assert (path.read_text(), path.stat().st_ino == original_inodes[device_id]) == (
            body,
            device_id != "007",
        )
    assert len(list(base_dir.glob("state/bias_files/?/*"))) == len(EDGE_CASE_IDS)


def test_installation_files_are_loaded_as_input_tables(spark, tmp_path):
    device_dir = tmp_path / "roof 1+é"
    device_dir.mkdir()
    (device_dir / "store.csv").write_text(
        "TimeStamp,CurrentTemperature\n2025-03-04 09:00:00,20\n"
    )
    header = ",".join(field for _, field, _ in forecast_files.RECORD_FIELDS)
    (device_dir / "snapshot_1.csv").write_text(
        f"{header},Snapshot_Taken_At\n"
        "2025-03-04 11:00:00,11,63,0.2,-0.9,0.8,0.4,20.125,21.0,2025-03-04 09:22:01.500000\n"
    )
    stores_df = device_files.gather(spark, f"{tmp_path}/*/store.csv")
    assert collect_sorted(csv_stores.scan(stores_df), "device_id", "temp") == [
        ("roof 1+é", 20.0)
    ]
    assert collect_sorted(
        forecast_files.gather_snapshots(spark, f"{tmp_path}/*/snapshot_*.csv")
    ) == [("roof 1+é", at("09:22:01.5"), at("11:00"), 2, 20.125, 21.0)]
