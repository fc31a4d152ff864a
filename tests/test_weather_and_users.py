"""Weather replies, current user documents, history merges and enrichment on hand-built rows."""

from __future__ import annotations

from datetime import datetime

from rows import docs, obs, payload, ts, user

from tillflow import jobs
from tillflow.plans import users, weather


def at(h):
    return datetime(2025, 1, 1, h)


def test_replies_parse_as_json_or_python_literals_and_junk_is_marked(spark):
    # All replies below are made up for the test.
    replies = [
        ("1", "1", 200, payload("Rain"), at(1)),
        ("2", "2", 200, payload("Snow", quote="'").replace("'humidity': 50", "'humidity': None, 'x': True"), at(1)),
        ("3", "3", 200, '{"coord": {"lon": 1.0, "lat": 2.0}, "weather": [], "main": {"temp": 280.5}}', at(1)),
        ("4", "4", 200, '{"coord": {"lon": 1.0, "lat": 2.0}', at(1)),
        ("5", "5", 500, '{"cod": "500", "message": "unavailable"}', at(1)),
        ("6", "6", 200, None, at(1)),
        ("7", "7", 200, "[1, 2]", at(1)),
        ("8", "8", 200, '{"main": {"temp": 300.0}}', at(1)),
    ]
    got = {r.lat: r for r in weather.parse_weather_payload(obs(spark, replies)).collect()}
    assert got["1"].parsed and got["1"].main_weather == "Rain" and got["1"].conditions == 1
    assert got["2"].parsed and got["2"].main_weather == "Snow" and got["2"].humidity is None
    assert got["3"].parsed and got["3"].main_weather is None and got["3"].conditions == 0 and got["3"].temperature == 280.5
    assert not got["4"].parsed and got["4"].temperature is None
    assert got["5"].parsed and got["5"].main_weather is None
    assert not got["6"].parsed and not got["7"].parsed
    assert got["8"].parsed and got["8"].conditions == 0


def test_snapshot_takes_the_latest_usable_lookup(spark):
    replies = [
        ("1.5000", "2.5000", 200, payload("Rain"), at(1)),
        ("1.5000", "2.5000", 200, payload("Clear"), at(2)),
        ("1.5000", "2.5000", 429, None, at(3)),
        ("1.5000", "2.5000", 200, "{truncated", at(4)),
        ("9.0", "9.0", 404, None, at(1)),
    ]
    snap = weather.weather_by_coordinate(obs(spark, replies)).collect()
    assert [(r.lat, r.main_weather, r.fetched_at) for r in snap] == [("1.5000", "Clear", at(2))]


def test_lookup_calls_once_per_distinct_coordinate(spark):
    coords = spark.createDataFrame([("1", "2")] * 50 + [("3", "4")] * 7 + [(None, "4"), ("3", None)], "lat string, lng string")

    def fetch(lat, lng):
        # A stand-in for the weather service, made up for the test.
        import json

        return 200, json.dumps({"coord": {"lat": float(lat), "lon": float(lng)}, "weather": [{"main": "Clouds"}]})

    looked_up = weather.lookup_weather(coords, fetch, partitions=3).collect()
    assert sorted((r.lat, r.lng, r.status) for r in looked_up) == [("1", "2", 200), ("3", "4", 200)]


def test_later_document_wins_and_history_merges(spark):
    rows = [
        user(1, "Ann", fetched=ts(1), line=1),
        user(1, "Ann B", city="Oslo", fetched=ts(5), line=7),
        user(2, "Bo", company=None, lat=None, lng=None, fetched=ts(2), line=2),
    ]
    d = docs(spark, rows)
    current = {r.id: r.name for r in users.user_directory_ingest(d).collect()}
    assert current == {1: "Ann B", 2: "Bo"}
    one_go = users.customer_history(d)
    stored = users.customer_history(docs(spark, rows[:1]))
    merged = users.customer_history(docs(spark, rows[1:]), stored=stored)
    cols = users.HISTORY_COLUMNS
    assert sorted(tuple(r) for r in merged.select(*cols).collect()) == sorted(tuple(r) for r in one_go.select(*cols).collect())
    hist = {(r.id, r.version): (r.valid_to, r.is_current) for r in one_go.collect()}
    assert hist == {(1, 1): (ts(5), False), (1, 2): (None, True), (2, 1): (None, True)}


def test_missing_weather_list_counts_zero_with_ansi_off(spark):
    # A reply made up for the test: a dict without a weather list.
    replies = [("1", "1", 200, '{"main": {"temp": 300.0}}', at(1)), ("2", "2", 200, None, at(1))]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = {r.lat: r.conditions for r in weather.parse_weather_payload(obs(spark, replies)).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert got == {"1": 0, "2": None}


def test_no_reply_fails_the_others(spark):
    # Replies made up for the test: a lone surrogate in literal text, one nested far too deeply, and a good one.
    replies = ["{'weather': [{'main': '\\ud800'}]}", '{"a":' * 50_000 + "1" + "}" * 50_000, payload("Clear")]
    rows = [(str(i), "1", 200, text, datetime(2025, 1, 1)) for i, text in enumerate(replies)]
    got = {r.lat: r.main_weather for r in weather.parse_weather_payload(obs(spark, rows)).collect()}
    assert len(got) == 3 and got["1"] is None and got["2"] == "Clear"


def test_history_job_merges_into_the_version_before(spark, scratch):
    old = [user(1, "Ann", fetched=ts(1)), user(2, "Bo", fetched=ts(1), line=2)]
    new = [user(1, "Ann B", fetched=ts(5), source="users-2.jsonl")]
    for name, rows in (("first", old), ("second", new)):
        docs(spark, rows).write.parquet(f"{scratch}/{name}/user_docs.parquet")
    jobs.customer_scd_history(spark, f"{scratch}/first", out=f"{scratch}/v1")
    merged = jobs.customer_scd_history(spark, f"{scratch}/second", stored=f"{scratch}/v1", out=f"{scratch}/v2")
    got = sorted((r.id, r.version, r.name, r.is_current) for r in merged.collect())
    assert got == [(1, 1, "Ann", False), (1, 2, "Ann B", True), (2, 1, "Bo", True)]
    assert spark.read.parquet(f"{scratch}/v1").count() == 2
