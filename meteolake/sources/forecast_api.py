"""Reading the forecast service as a Spark data source.

A call asks for the measures of one station over a range of days.  The calls
are written to shared storage in small groups, and each group is one partition
of the source: a task sends its calls, and repeats those that fail.  Nothing
but the names of the groups passes through the driver.

The source speaks to the service itself (option ``url``) or plays back recorded
replies (option ``replies``), so that loads can be repeated without network.
"""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from meteolake.session import new_work_dir, with_library
from meteolake.sources.files import open_storage

#: Sendings of one call at most.
SENDINGS = 6
#: Calls that one task sends, on average.
CALLS_PER_TASK = 50
REPLY_SCHEMA = (
    "call_id BIGINT, start_s BIGINT, end_s BIGINT, step_s BIGINT, utc_offset_s INT, "
    "series ARRAY<ARRAY<DOUBLE>>, sendings INT, error STRING"
)
REPLY_FIELDS = ["start_s", "end_s", "step_s", "utc_offset_s", "series"]
#: ``REPLY_SCHEMA`` as the source hands rows over.
ANSWER = pa.schema(
    [("call_id", pa.int64()), ("start_s", pa.int64()), ("end_s", pa.int64()), ("step_s", pa.int64()), ("utc_offset_s", pa.int32()),
     ("series", pa.list_(pa.list_(pa.float64()))), ("sendings", pa.int32()), ("error", pa.string())]
)


class ServiceError(Exception):
    """The service did not answer a sending, or answered with a failure."""


class HttpJsonTransport:
    """Sends a call to the forecast service's JSON endpoint (unix-time axis)."""

    def __init__(self, base_url: str, timeout_s: float = 30.0):
        self.base_url = base_url
        self.timeout_s = timeout_s

    def __call__(self, call: dict) -> dict:
        params = {
            "latitude": call["latitude"],
            "longitude": call["longitude"],
            "start_date": str(call["start_date"]),
            "end_date": str(call["end_date"]),
            "hourly": ",".join(call["variables"]),
            "timeformat": "unixtime",
        }
        if call.get("timezone"):
            params["timezone"] = call["timezone"]
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
            body = json.loads(resp.read().decode("utf-8"))
        hourly = body["hourly"]
        times = hourly["time"]
        step = times[1] - times[0] if len(times) > 1 else 3600
        start = times[0] if times else 0
        return {
            "start_s": start,
            "end_s": (times[-1] + step) if times else start,
            "step_s": step,
            "utc_offset_s": int(body.get("utc_offset_seconds", 0)),
            "series": [[None if v is None else float(v) for v in hourly[name]] for name in call["variables"]],
        }


class RecordedReplies:
    """Answers each sending of a call with its next recorded reply, by try number, then reply id.

    The replies stay in their Arrow table; only the one that is sent is unpacked.
    """

    def __init__(self, replies: pa.Table | None):
        self.replies, self.left = replies, {}
        keys = replies.select(["try_no", "reply_id", "call_id"]).to_pylist() if replies else []
        for row in sorted(range(len(keys)), key=lambda k: (keys[k]["try_no"], keys[k]["reply_id"]), reverse=True):
            self.left.setdefault(keys[row]["call_id"], []).append(row)
        self.begun: set[int] = set()

    def __call__(self, call: dict) -> dict:
        left = self.left.get(call["call_id"], [])
        if call["call_id"] not in self.begun:  # an earlier load may have used some of them
            self.begun.add(call["call_id"])
            del left[max(len(left) - (call.get("sent") or 0), 0) :]
        if not left:
            raise ServiceError("no further reply")
        (reply,) = self.replies.slice(left.pop(), 1).to_pylist()
        if reply["http_status"] != 200:
            raise ServiceError(f"status {reply['http_status']}" if reply["http_status"] else "timed out")
        return reply


def call_with_retries(send: Callable[[], dict], sendings: int = SENDINGS, wait_s: float = 0.2,
                      sleep: Callable[[float], None] = time.sleep) -> tuple[dict | None, int, str | None]:
    """(reply, sendings used, last error); waits wait_s, 2 * wait_s, 4 * wait_s, ... in between."""
    error = None
    for turn in range(sendings):
        try:
            return send(), turn + 1, None
        except Exception as exc:  # whatever goes wrong on the way counts as a failed sending
            error = f"{type(exc).__name__}: {exc}"
            if wait_s and turn + 1 < sendings:
                sleep(wait_s * 2**turn)
    return None, sendings, error


class CallGroup(InputPartition):
    """The calls that one task sends."""


class ForecastReader(DataSourceReader):
    """Sends every call of the folder ``calls`` and returns one row for each."""

    def __init__(self, options: dict):
        self.calls, self.url, self.replies = options["calls"], options.get("url"), options.get("replies")
        self.sendings, self.wait_s = int(options.get("sendings", SENDINGS)), float(options.get("wait_s", 0.2))

    def partitions(self) -> list[CallGroup]:
        storage, folder = open_storage(self.calls)
        names = (info.base_name for info in storage.get_file_info(FileSelector(folder)))
        return [CallGroup(name) for name in sorted(names) if name.startswith("part=")]

    def read(self, partition: CallGroup) -> Iterator[pa.RecordBatch]:
        """A batch for each call: Spark would gather thousands of rows as Python objects first."""
        send = HttpJsonTransport(self.url) if self.url else RecordedReplies(self._table(self.replies, partition.value))
        for call in self._table(self.calls, partition.value).to_pylist():
            reply, used, error = call_with_retries(lambda: send(call), self.sendings, self.wait_s)
            answer = {field: (reply or {}).get(field) for field in REPLY_FIELDS}
            yield pa.RecordBatch.from_pylist([answer | {"call_id": call["call_id"], "sendings": used, "error": error}], ANSWER)

    @staticmethod
    def _table(folder: str, part: str) -> pa.Table | None:
        storage, path = open_storage(f"{folder}/{part}")
        if storage.get_file_info(path).type.name == "NotFound":
            return None
        return pq.read_table(path, filesystem=storage, partitioning=None, use_threads=False)


class ForecastSource(DataSource):
    """The forecast service as ``spark.read.format("weather_forecast")``."""

    @classmethod
    def name(cls) -> str:
        return "weather_forecast"

    def schema(self) -> str:
        return REPLY_SCHEMA

    def reader(self, schema) -> ForecastReader:
        return ForecastReader(dict(self.options))


def fetch(spark: SparkSession, calls: DataFrame, replies: DataFrame | None = None, **options: str) -> DataFrame:
    """Send every call; its columns with the reply that counts, ``sendings`` and the last ``error``.

    ``calls`` has call_id, the coordinates, start_date, end_date, timezone and
    variables; a column ``sent`` says how many recorded replies were used up
    before.  The first successful reply of at most ``sendings`` counts, whatever it
    holds.  A call that never succeeds has null reply columns and an error.
    ``options`` are those of the source, such as ``url``.
    """
    work = new_work_dir(spark, "fetch")
    parts = calls.count() // CALLS_PER_TASK + 1

    def grouped(rows: DataFrame, name: str) -> str:
        part = F.pmod(F.xxhash64("call_id"), F.lit(parts)).alias("part")
        rows.select("*", part).repartition("part").write.partitionBy("part").parquet(f"{work}/{name}")
        return f"{work}/{name}"

    options["calls"] = grouped(calls, "calls")
    if replies is not None:
        options |= {"replies": grouped(replies, "replies"), "wait_s": "0"}
    with_library(spark).dataSource.register(ForecastSource)
    spark.read.format("weather_forecast").options(**options).load().write.parquet(f"{work}/answers")
    # Kept, because reading the source again would send every call again.
    return calls.join(spark.read.schema(REPLY_SCHEMA).parquet(f"{work}/answers"), "call_id")
