"""The forecast-service source and repeated loads; all calls and replies are made up for the tests."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from meteolake.operators import replies as R
from meteolake.plans.reload import backfill_until_complete
from meteolake.sources.forecast_api import ANSWER, CallGroup, ForecastReader, call_with_retries, fetch

DAY = dt.date(2024, 1, 1)
START = 1704067200
CALLS = "call_id BIGINT, location_id BIGINT, latitude DOUBLE, longitude DOUBLE, start_date DATE, end_date DATE, timezone STRING, variables ARRAY<STRING>"
REPLIES = "reply_id BIGINT, call_id BIGINT, try_no INT, http_status INT, start_s BIGINT, end_s BIGINT, step_s BIGINT, utc_offset_s INT, series ARRAY<ARRAY<DOUBLE>>"


def call(call_id, location=7, days=1, variables=("rain",)):
    return call_id, location, 6.2, -75.5, DAY, DAY + dt.timedelta(days=days - 1), None, list(variables)


def answer(series, hours=None, start=START):
    return 200, start, start + 3600 * (len(series[0]) if hours is None else hours), 3600, 0, series


FAILED, TIMED_OUT = (500, None, None, None, None, None), (None, None, None, None, None, None)


def tables(spark, calls, answers):
    rows = [(100 * c + k, c, k, *a) for c, own in answers.items() for k, a in enumerate(own, 1)]
    return spark.createDataFrame(calls, CALLS), spark.createDataFrame(rows[::-1], REPLIES)


def test_retries_then_gives_up():
    waits = []

    def send():
        raise ConnectionError("refused")

    reply, used, error = call_with_retries(send, sendings=4, wait_s=0.5, sleep=waits.append)
    assert reply is None and used == 4 and "refused" in error and waits == [0.5, 1.0, 2.0]


def test_answers_leave_the_source_one_by_one(scratch):
    reply = {"call_id": 1, "reply_id": 5, "try_no": 1, "http_status": 200, "start_s": START, "end_s": START + 7200, "step_s": 3600, "utc_offset_s": 0, "series": [[1.0, None]]}
    for name, rows in (("calls", [{"call_id": 1}, {"call_id": 2}]), ("replies", [reply])):
        os.makedirs(f"{scratch}/{name}/part=0")
        pq.write_table(pa.Table.from_pylist(rows), f"{scratch}/{name}/part=0/rows.parquet")
    reader = ForecastReader({"calls": f"{scratch}/calls", "replies": f"{scratch}/replies", "wait_s": "0"})
    batches = list(reader.read(CallGroup("part=0")))
    assert [(b.num_rows, b.schema) for b in batches] == [(1, ANSWER)] * 2
    assert [b.to_pylist()[0]["series"] for b in batches] == [[[1.0, None]], None]


def test_first_success_of_six_sendings_counts(spark):
    answers = {
        1: [FAILED, TIMED_OUT, answer([[1.0, None, float("inf")]]), answer([[9.0, 9.0, 9.0]])],
        2: [FAILED] * 6 + [answer([[1.0]])],  # too late
        3: [answer([[1.0]], hours=2), answer([[1.0, 2.0]])],  # cut off: counts, but is of no use
        4: [answer([[]]), answer([[1.0]])],  # empty
        5: [answer([[1.0], [2.0], [3.0]])],
    }
    calls, replies = tables(spark, [call(k) for k in (1, 2, 3, 4, 6)] + [call(5, variables=["wind_speed_10m", "rain", "rain"])], answers)
    answered = fetch(spark, calls, replies)
    found = R.reply_hours(answered).orderBy("call_id", "hour").collect()
    assert [(r["call_id"], r["hour"].hour, r["rain"], r["wind_speed_10m"]) for r in found] == [(1, 0, 1.0, None), (1, 1, None, None), (1, 2, None, None), (5, 0, 2.0, 1.0)]
    silent = {r["call_id"]: (r["sendings"], r["error"]) for r in R.unanswered_calls(answered).collect()}
    assert silent == {2: (6, "ServiceError: status 500"), 6: (6, "ServiceError: no further reply")}
    assert [(r["call_id"], r["hours"], r["lengths"]) for r in R.unusable_replies(answered).collect()] == [(3, 2, [1])]


def test_later_calls_win_within_their_days(spark):
    calls, replies = tables(spark, [call(1), call(2)], {1: [answer([[1.0, 2.0, 3.0]], start=START - 3600)], 2: [answer([[None]])]})
    hours = R.reply_hours(fetch(spark, calls, replies), keep=["start_date", "end_date"])
    assert [r["rain"] for r in R.latest_call_hours(hours).orderBy("hour").collect()] == [None, 3.0]


def test_calls_are_repeated_until_their_days_are_whole(spark):
    full, half = [[1.0] * 24], [[1.0] * 12 + [None] * 12]
    answers = {
        1: [answer(full)],
        2: [FAILED, answer(half), answer(half), FAILED, answer([[None] * 12 + [2.0] * 12])],
        3: [FAILED] * 7 + [answer(full)],
        4: [answer(half)] * 20,
    }
    calls, replies = tables(spark, [call(k, location=k) for k in range(1, 6)], answers)
    found = {r["location_id"]: (r["hours"], r["round"], r["complete"]) for r in backfill_until_complete(spark, calls, replies).collect()}
    assert found == {1: (24, 1, True), 2: (24, 3, True), 3: (24, 2, True), 4: (12, 1, False), 5: (0, None, False)}
    assert backfill_until_complete(spark, calls.limit(0), replies).count() == 0
