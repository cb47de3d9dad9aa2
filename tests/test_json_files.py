"""Reading dated JSON files. The events are made up for the test."""

import datetime as dt
import json

import pytest

from clicktrail.jobs.load import extract_json_files

EVENTS = [
    {"_id": {"$binary": "a"}, "Type": {"Name": "Cart", "Value": 4}, "CreateDate": {"$date": 1552606200123}},
    {"_id": {"$binary": "b"}, "Url": "", "IsDirect": True, "Agent": {"OS": {"Family": "Linux"}}, "Other": [1]},
    {"_id": {"$binary": "b"}, "CustomerId": None, "CreateDate": {"$date": "2019-03-15T01:30:00+02:00"}},
]


def test_reads_only_the_chosen_dates(spark, tmp_path):
    (tmp_path / "2026-03-30.json").write_text(json.dumps(EVENTS, indent=2))
    (tmp_path / "2026-03-31.json").mkdir()
    (tmp_path / "2026-03-31.json" / "part-0").write_text(json.dumps(EVENTS[:1]))
    (tmp_path / "2026-04-01.json").write_text('[{"_id": {"$binary": "a"}},\n {"_id": ')
    (tmp_path / "notes.json").write_text("no export")

    rows = extract_json_files(spark, str(tmp_path), ["2026-03-30", "2026-03-31", "2026-05-01"])
    columns = ["batch_date", "id_binary", "type_value", "url", "os_family", "is_direct", "create_date"]
    found = sorted(map(tuple, rows.select(columns).collect()), key=str)
    time = dt.datetime(2019, 3, 14, 23, 30, 0, 123000)
    first, second = dt.date(2026, 3, 30), dt.date(2026, 3, 31)
    assert found == sorted([
        (first, "a", 4, None, None, None, time),
        (first, "b", None, None, "Linux", True, None),
        (first, "b", None, None, None, None, time.replace(microsecond=0)),
        (second, "a", 4, None, None, None, time),
    ], key=str)
    assert extract_json_files(spark, str(tmp_path), ["2026-05-01"]).count() == 0
    with pytest.raises(Exception, match="2026-04-01.json"):
        extract_json_files(spark, str(tmp_path))
