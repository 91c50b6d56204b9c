"""REST endpoints, fetched on cluster tasks into rows of the landing layout.

The requests are rows of a DataFrame, so any number of them is spread over the tasks, and
bodies never pass through the driver. Every attempt becomes one row, as
:mod:`tollgate.sources.landing` reads them: write them to the landing folder before anything
else uses them, since each further action would send the requests again.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.contracts import ALL_TABLES
from tollgate.sources.landing import CALLS_SCHEMA, MAX_ATTEMPTS

# Status and body, and when the answer was asked for if that is not now.
Answer = tuple[int | None, str | None] | tuple[int | None, str | None, dt.datetime]

# Endpoints that give a snapshot as of now and take no date.
SNAPSHOT_ENDPOINTS = frozenset(t.endpoint for t in ALL_TABLES if t.is_master)

_ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_ARROW_SCHEMA = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (c.split() for c in CALLS_SCHEMA.split(", "))])


@dataclass(frozen=True)
class HttpGet:
    """GET ``base_url + endpoint`` with the request's ``date`` and ``page`` as parameters.

    The endpoints of ``undated`` are asked without a date, and for their first page without a page.
    ``headers`` (such as a token) and ``params`` go with every request. An answer that breaks
    off, or is not UTF-8, counts as none, like a timeout.
    """

    base_url: str
    headers: dict[str, str] = field(default_factory=dict)
    params: dict[str, str] = field(default_factory=dict)
    timeout: float = 30
    undated: frozenset[str] = SNAPSHOT_ENDPOINTS

    def __call__(self, request: dict, attempt: int) -> Answer:
        given = {"date": request["logical_date"], "page": request["page"]}
        if request["endpoint"] in self.undated:
            given = {"page": request["page"] if (request["page"] or 1) > 1 else None}
        params = self.params | {k: str(v) for k, v in given.items() if v is not None}
        url = self.base_url.rstrip("/") + request["endpoint"] + ("?" + urllib.parse.urlencode(params) if params else "")
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=self.headers), timeout=self.timeout) as answer:
                return answer.status, answer.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, None
        except (OSError, http.client.HTTPException, UnicodeDecodeError):
            return None, None


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def _is_json(body: str | None) -> bool:
    """Whether the landing reader can parse the body; unlike Python it takes no ``NaN`` or ``Infinity``."""
    try:
        json.loads(body or "", parse_constant=_no_number)
    except ValueError:
        return False
    return True


def _attempts(request: dict, get: Callable[[dict, int], Answer], delay: float, retry_delay: float) -> Iterator[dict]:
    """One landing row per attempt, up to the first good answer."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        at, start = dt.datetime.now(dt.UTC), time.monotonic()
        status, body, *asked = get(request, attempt)
        yield {
            **{c: request[c] for c in ("request_id", "endpoint", "logical_date", "page")},
            "call_id": request["call_ids"][attempt - 1], "attempt": attempt, "requested_at": asked[0] if asked else at, "http_status": status,
            "elapsed_ms": int(1000 * (time.monotonic() - start)), "body": body,
        }
        if status == 200 and _is_json(body):
            time.sleep(delay)
            return
        if attempt < MAX_ATTEMPTS:
            time.sleep(retry_delay)


def fetch_calls(
    requests: DataFrame,
    get: Callable[[dict, int], Answer],
    run_at: dt.datetime,
    parallel: int = 8,
    delay: float = 0.5,
    retry_delay: float = 5.0,
) -> DataFrame:
    """Fetch ``requests`` (endpoint, logical_date, page) and return every attempt as a landed call.

    ``get`` takes a request's row and the attempt's number, and returns the HTTP status (null
    after a timeout) and the body; see :class:`HttpGet`. Any answer but a 200 with a JSON body is
    retried after ``retry_delay`` seconds, three attempts in all; requests that stay without a
    good answer do not stop the others. ``parallel`` bounds the requests under way at a time.

    Repeated requests are sent once, but for those told apart by a ``request_id`` of their own. Ids follow from the request and ``run_at``, so a task that
    runs again after an executor was lost lands the same calls, not further ones.
    """
    key = ["endpoint", "logical_date", "page"]
    typed = requests.withColumns({"logical_date": F.col("logical_date").cast("date"), "page": F.col("page").cast("int")})
    named = F.to_json(F.struct(*key, F.lit(run_at).alias("run_at")))
    if "request_id" in requests.columns:
        numbered = typed.dropDuplicates(["request_id"])
    else:
        numbered = typed.dropDuplicates(key).withColumn("request_id", F.xxhash64(named))
    calls = F.array(*[F.xxhash64("request_id", F.lit(n)) for n in range(1, MAX_ATTEMPTS + 1)])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                request = batch.slice(i, 1).to_pylist()[0]
                yield pa.RecordBatch.from_pylist(list(_attempts(request, get, delay, retry_delay)), schema=_ARROW_SCHEMA)

    spread = numbered.withColumn("call_ids", calls).repartition(parallel, "request_id")
    return spread.mapInArrow(fetch, CALLS_SCHEMA)
