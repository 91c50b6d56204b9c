"""Landed REST calls: retries, reruns, page choice and envelope unnesting.

Every attempt of every request lands as one row (``call_id``, ``request_id``,
``endpoint``, ``logical_date``, ``page``, ``attempt``, ``requested_at``,
``http_status``, ``body``). Bodies are the only wide column, so the plan is split:

1. A metadata pass decides, per attempt, whether it succeeded (HTTP 200 and a body
   that parses as JSON), then resolves each request and chooses one request per
   page. Only narrow columns are shuffled, keyed by ``request_id``.
2. The chosen attempts (one narrow row per page) are checkpointed, sized, and joined
   back to the landed rows, broadcast when the bound holds. Bodies are parsed once
   more, as VARIANT, and their ``results`` arrays exploded on the executors that read
   them. Only the bodies of calls that landed more than once are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.sizing import broadcast_if_small
from tollgate.session import cut_lineage

CALLS_SCHEMA = (
    "call_id bigint, request_id bigint, endpoint string, logical_date date, page int, attempt int, "
    "requested_at timestamp, http_status int, elapsed_ms bigint, body string"
)

# A request counts at most this many attempts, taken in attempt order.
MAX_ATTEMPTS = 3

OUTCOME_COLUMNS = [
    "request_id",
    "endpoint",
    "logical_date",
    "page",
    "attempts",
    "success_attempt",
    "outcome",
    "decided_status",
    "first_requested_at",
]

EXTRACT_COLUMNS = ["endpoint", "logical_date", "page", "request_id", "position", "record", "bad_envelope"]


def accept_repeated_keys(spark: SparkSession) -> None:
    """Read an object that repeats a key with the last of its values, instead of refusing it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_calls(spark: SparkSession, landing: str, pattern: str = "*.parquet") -> DataFrame:
    """Every call landed so far in the folder ``landing``."""
    accept_repeated_keys(spark)
    return spark.read.schema(CALLS_SCHEMA).option("pathGlobFilter", pattern).parquet(landing)


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def attempt_succeeded() -> Column:
    """HTTP 200 with a body that is well-formed JSON of any kind.

    The parser stops after the first value, whatever follows. In brackets, the body must be
    the only element of a list, which text behind the value prevents.
    """
    listed = F.expr("try_parse_json(concat('[', body, ']'))")
    only = F.try_variant_get(listed, "$[0]", "variant").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.coalesce((F.col("http_status") == 200) & only, F.lit(False))


def judged_calls(calls: DataFrame) -> DataFrame:
    """The narrow columns of each attempt and ``ok``, whether it succeeded.

    This reads every body; a job that needs the verdicts again can store these rows.
    """
    return calls.select(
        "call_id",
        "request_id",
        "endpoint",
        "logical_date",
        "page",
        "attempt",
        "requested_at",
        "http_status",
        attempt_succeeded().alias("ok"),
    )


def resolved_requests(calls: DataFrame) -> DataFrame:
    """One row per request, with the outcome columns plus the winning ``call_id``."""
    return resolve(judged_calls(calls))


def resolve(judged: DataFrame) -> DataFrame:
    """:func:`resolved_requests` from the rows of :func:`judged_calls`."""
    # One shuffle on request_id serves the de-duplication, the window and the aggregate:
    # each of them only needs all attempts of a request in one partition. A call landed
    # more than once counts once; its number of copies is kept for the body read.
    meta = (
        judged.repartition("request_id")
        .groupBy("request_id", "call_id")
        .agg(
            *[F.any_value(c).alias(c) for c in ("endpoint", "logical_date", "page", "attempt", "requested_at",
                                                  "http_status")],
            F.bool_or("ok").alias("ok"),
            F.count(F.lit(1)).alias("_copies"),
        )
    )
    counted = meta.withColumn(
        "_n", F.row_number().over(Window.partitionBy("request_id").orderBy("attempt", "call_id"))
    ).where(F.col("_n") <= MAX_ATTEMPTS)
    success = F.min(F.when(F.col("ok"), F.struct("attempt", "call_id", "http_status", "_copies")))
    last = F.max(F.struct("_n", "http_status"))
    agg = counted.groupBy("request_id").agg(
        F.any_value("endpoint").alias("endpoint"),
        F.any_value("logical_date").alias("logical_date"),
        F.any_value("page").alias("page"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        success.alias("_success"),
        last.alias("_last"),
        F.min("requested_at").alias("first_requested_at"),
    )
    return agg.select(
        "request_id",
        "endpoint",
        "logical_date",
        "page",
        "attempts",
        F.col("_success.attempt").cast("int").alias("success_attempt"),
        F.when(F.col("_success").isNotNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        F.when(F.col("_success").isNotNull(), F.col("_success.http_status"))
        .otherwise(F.col("_last.http_status"))
        .cast("int")
        .alias("decided_status"),
        "first_requested_at",
        F.col("_success.call_id").alias("success_call_id"),
        F.col("_success._copies").alias("success_copies"),
    )


def request_outcomes(calls: DataFrame) -> DataFrame:
    """Resolve each request and its retries to one outcome row."""
    return resolved_requests(calls).select(*OUTCOME_COLUMNS)


def _scope(calls: DataFrame, endpoint: str | None, first=None, last=None) -> DataFrame:
    out = calls
    if endpoint is not None:
        out = out.where(F.col("endpoint") == F.lit(endpoint))
    if first is not None:
        out = out.where(F.col("logical_date") >= F.lit(_date(first)))
    if last is not None:
        out = out.where(F.col("logical_date") <= F.lit(_date(last)))
    return out


def chosen_requests(requests: DataFrame) -> DataFrame:
    """Per (endpoint, logical_date, page) the ok request fetched last.

    A later rerun of a page replaces an earlier fetch; ties go to the higher request_id.
    """
    w = Window.partitionBy("endpoint", "logical_date", "page").orderBy(
        F.col("first_requested_at").desc(), F.col("request_id").desc()
    )
    ok = requests.where(F.col("outcome") == "ok")
    return ok.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def complete_dates(requests: DataFrame) -> DataFrame:
    """(endpoint, logical_date) pairs on which every landed page has an ok request."""
    pages = requests.groupBy("endpoint", "logical_date", "page").agg(
        F.bool_or(F.col("outcome") == "ok").alias("page_ok")
    )
    return (
        pages.groupBy("endpoint", "logical_date")
        .agg(F.bool_and("page_ok").alias("complete"))
        .where(F.col("complete"))
        .select("endpoint", "logical_date")
    )


def snapshot_requests(requests: DataFrame, endpoint: str, as_of) -> DataFrame:
    """Chosen requests of the latest complete logical_date of ``endpoint`` not after ``as_of``."""
    scoped = _scope(requests, endpoint, last=as_of)
    latest = complete_dates(scoped).agg(F.max("logical_date").alias("snapshot_date"))
    chosen = chosen_requests(scoped)
    # ``latest`` is a single-row aggregate, so broadcasting it is bounded by construction.
    return chosen.join(F.broadcast(latest), chosen["logical_date"] == latest["snapshot_date"]).drop("snapshot_date")


def page_elements(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Explode the successful bodies of ``requests`` into one row per results element.

    ``requests`` is a set of resolved request rows (with ``success_call_id``). Output
    columns: endpoint, logical_date, page, request_id, first_requested_at, position,
    value (VARIANT element, NULL for a bad envelope) and bad_envelope.

    An object body without ``results`` or with an empty array gives no rows. A body
    that is not an object, or whose ``results`` is null or not an array, gives one
    row with a NULL position and value.
    """
    keys = cut_lineage(
        requests.select(
            F.col("success_call_id").alias("call_id"),
            "request_id",
            "endpoint",
            "logical_date",
            "page",
            "first_requested_at",
            F.col("success_copies").alias("_copies"),
        ).where(F.col("call_id").isNotNull())
    )
    repeated = not keys.where(F.col("_copies") > 1).isEmpty()
    bodies = calls.select("call_id", "body").join(broadcast_if_small(keys), "call_id")
    if repeated:
        # Calls landed more than once are reduced to one copy. Only their bodies move, at the
        # price of a second scan, which is left out where there are none.
        bodies = bodies.where(F.col("_copies") == 1).unionByName(
            bodies.where(F.col("_copies") > 1).dropDuplicates(["call_id"])
        )
    bodies = bodies.drop("_copies")
    v = F.expr("try_parse_json(body)")
    parsed = bodies.select("*", v.alias("_v")).drop("body")
    shape = F.expr("schema_of_variant(_v)")
    results = F.expr("variant_get(_v, '$.results')")
    results_shape = F.expr("schema_of_variant(variant_get(_v, '$.results'))")
    bad = (~shape.startswith("OBJECT")) | (results.isNotNull() & ~results_shape.startswith("ARRAY"))
    arr = F.expr("try_variant_get(_v, '$.results', 'array<variant>')")
    # The envelope is judged once per body, before the explode: evaluated after it, the
    # shape of the whole body would be recomputed for every record it holds.
    judged = parsed.select(
        "endpoint", "logical_date", "page", "request_id", "first_requested_at",
        bad.alias("bad_envelope"),
        F.when(~bad, arr).alias("_arr"),
    )
    # A bad envelope explodes to one element (NULL); posexplode keeps this free of lambdas.
    elements = F.when(F.col("bad_envelope"), F.array(F.lit(None).cast("variant"))).otherwise(
        F.coalesce(F.col("_arr"), F.array().cast("array<variant>"))
    )
    exploded = judged.select(
        "endpoint", "logical_date", "page", "request_id", "first_requested_at", "bad_envelope",
        F.posexplode(elements).alias("_pos", "value"),
    )
    return exploded.select(
        "endpoint",
        "logical_date",
        "page",
        "request_id",
        "first_requested_at",
        "bad_envelope",
        F.when(~F.col("bad_envelope"), F.col("_pos")).cast("int").alias("position"),
        "value",
    )


def as_extract(elements: DataFrame) -> DataFrame:
    """Present exploded elements with the record as JSON text."""
    return elements.select(
        "endpoint",
        "logical_date",
        "page",
        "request_id",
        "position",
        F.to_json("value").alias("record"),
        "bad_envelope",
    )


def extract_elements_by_date(calls: DataFrame, endpoint: str, first=None, last=None) -> DataFrame:
    """VARIANT elements of the pages chosen for ``endpoint`` over run dates [first, last], or all."""
    scoped = _scope(calls, endpoint, first, last)
    return page_elements(scoped, chosen_requests(resolved_requests(scoped)))


def extract_by_date(calls: DataFrame, endpoint: str, first, last) -> DataFrame:
    """Date-scoped extract: every record landed for ``endpoint`` on run dates [first, last].

    Records are not filtered again by their own business date.
    """
    return as_extract(extract_elements_by_date(calls, endpoint, first, last))


def extract_snapshot_elements(calls: DataFrame, endpoint: str, as_of) -> DataFrame:
    """VARIANT elements of the latest complete snapshot of a master endpoint as of ``as_of``."""
    scoped = _scope(calls, endpoint, last=as_of)
    return page_elements(scoped, snapshot_requests(resolved_requests(scoped), endpoint, as_of))


def extract_snapshot(calls: DataFrame, endpoint: str, as_of) -> DataFrame:
    """Snapshot extract: the latest complete landed snapshot of a master endpoint."""
    return as_extract(extract_snapshot_elements(calls, endpoint, as_of))


def unnest_results(calls: DataFrame) -> DataFrame:
    """One row per results element of every ok request, reruns included (no page choice).

    ``error`` is 'bad_envelope' for an unusable body (one row, NULL position and
    record), 'not_object' for an element that is not a JSON object, else NULL.
    """
    ok = resolved_requests(calls).where(F.col("outcome") == "ok")
    elems = page_elements(calls, ok).select("request_id", "position", "bad_envelope", F.to_json("value").alias("record"))
    return elems.select(
        "request_id",
        "position",
        "record",
        F.when(F.col("bad_envelope"), F.lit("bad_envelope"))
        .when(~F.col("record").startswith("{"), F.lit("not_object"))
        .alias("error"),
    )
