"""The REST fetch log: request sets, retry outcomes and landing of replies.

Requests for the weather service are rows (one per location, day or
forecast), so a fetcher can run on executors with ``mapInPandas`` over a
repartitioned request table. Every attempt is logged with its status and
body; this module turns that log into outcomes under the retry policy and
lands successful replies as bronze rows. Nothing here holds the log on the
driver: outcomes are one grouped aggregate per request.

Retry policy: at most three attempts, in attempt order. Status 429, 500, 502,
503, 504 or no reply at all is retried after a back-off of ``1.5 ** k``
seconds (1 s, then 1.5 s); 200 is success; any other status fails at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.keys import location_key

# Statuses that are retried: rate limiting and transient server errors.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
MAX_ATTEMPTS = 3
# Back-off before attempt k+1, in milliseconds: 1000 * 1.5 ** (k - 1).
BACKOFF_MS = (1000, 1500)
CURRENT, HISTORY, FORECAST = "current.json", "history.json", "forecast.json"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (repeated log rows are copies)."""
    return requests.dropDuplicates(["request_id"])


def request_outcomes(
    requests: DataFrame,
    attempts: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    retryable=RETRYABLE_STATUSES,
    backoff_ms=BACKOFF_MS,
) -> DataFrame:
    """Per request id: outcome, attempts made, final status, body, error, wait.

    The outcome is decided by attempt number, never by arrival order, and
    repeated attempt rows are copies, so any order of the log gives the same
    result. Attempts after the deciding one are ignored.
    """
    aggs = []
    for k in range(1, max_attempts + 1):
        at = F.col("attempt") == k
        aggs += [
            F.max(at.cast("int")).alias(f"p{k}"),
            F.max(F.when(at, F.col("status_code"))).alias(f"s{k}"),
            F.max(F.when(at, F.col("error"))).alias(f"e{k}"),
            F.max(F.when(at, F.col("body"))).alias(f"b{k}"),
        ]
    per = attempts.filter(F.col("attempt").between(1, max_attempts)).groupBy("request_id").agg(*aggs)
    ids = distinct_requests(requests).select("request_id")
    j = ids.join(per, "request_id", "left")
    retry = ", ".join(str(s) for s in retryable)
    # made = attempts the policy makes: stop at the first decisive or missing attempt.
    made = "0"
    for k in range(max_attempts, 0, -1):
        present = f"coalesce(p{k}, 0) = 1"
        decisive = f"(s{k} IS NOT NULL AND s{k} NOT IN ({retry}))"
        nxt = made if k < max_attempts else str(max_attempts)
        made = f"CASE WHEN NOT ({present}) THEN {k - 1} WHEN {decisive} THEN {k} ELSE ({nxt}) END"
    j = j.withColumn("attempts", F.expr(made).cast("int"))

    def pick(prefix: str):
        e = F.lit(None)
        for k in range(1, max_attempts + 1):
            e = F.when(F.col("attempts") == k, F.col(f"{prefix}{k}")).otherwise(e)
        return e

    status, err, body = pick("s"), pick("e"), pick("b")
    ok = F.coalesce(status == 200, F.lit(False))
    waits = F.lit(0)
    total = 0
    for k, ms in enumerate(backoff_ms, start=2):
        total += ms
        waits = F.when(F.col("attempts") >= k, F.lit(total)).otherwise(waits)
    return j.select(
        "request_id",
        F.when(ok, F.lit("success")).otherwise(F.lit("failed")).alias("outcome"),
        "attempts",
        status.cast("int").alias("final_status"),
        F.when(ok, body).alias("body"),
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("attempts") == 0, F.lit(None).cast("string"))
        .when(status.isNull(), err)
        .otherwise(F.concat(F.lit("HTTP "), status.cast("string")))
        .alias("error"),
        waits.cast("bigint").alias("wait_ms"),
    )


def successful_replies(requests: DataFrame, attempts: DataFrame, endpoint: str) -> DataFrame:
    """Requests to ``endpoint`` whose outcome is success, with request fields and body."""
    req = distinct_requests(requests)
    out = request_outcomes(requests, attempts).filter(F.col("outcome") == "success")
    return req.filter(F.col("endpoint") == endpoint).join(out.select("request_id", "body"), "request_id")


def fetch_error_summary(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Requests, retries, attempts and failures per endpoint and final status."""
    out = request_outcomes(requests, attempts)
    j = distinct_requests(requests).select("request_id", "endpoint").join(out, "request_id")
    return j.groupBy("endpoint", "final_status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.sum("attempts").cast("bigint").alias("attempts_made"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )


# -- request sets -----------------------------------------------------------

def current_requests(locations: DataFrame) -> DataFrame:
    """One current-conditions request per enabled location (q unchanged)."""
    return locations.filter(F.col("enabled")).select(
        "location_id", F.lit(CURRENT).alias("endpoint"), "q"
    )


def history_requests(locations: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One history request per enabled location and day of an inclusive range."""
    days = F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    per_day = locations.filter(F.col("enabled")).select(
        "location_id", F.lit(HISTORY).alias("endpoint"), "q", F.explode(days).alias("__day")
    )
    return per_day.select("location_id", "endpoint", "q", F.date_format("__day", "yyyy-MM-dd").alias("dt"))


def forecast_requests(locations: DataFrame, days: int = 3) -> DataFrame:
    """One ``days``-day forecast request per enabled location."""
    return locations.filter(F.col("enabled")).select(
        "location_id", F.lit(FORECAST).alias("endpoint"), "q", F.lit(days).cast("int").alias("days")
    )


# -- payload source ---------------------------------------------------------

def json_source(attempts: DataFrame) -> DataFrame:
    """One JSON payload string per distinct successful (request_id, attempt)."""
    ok = attempts.filter(
        (F.col("status_code") == 200) & F.col("body").isNotNull() & (F.col("body") != "")
    )
    return ok.select("request_id", "attempt", F.col("body").alias("json_str")).dropDuplicates(
        ["request_id", "attempt"]
    )


def current_payloads(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Successful current-conditions replies that parse as a JSON object.

    Returns ``request_id, attempt, batch_id, pid, v`` where ``v`` is the parsed
    VARIANT and ``pid`` identifies the payload.
    """
    src = json_source(attempts)
    cur = distinct_requests(requests).filter(F.col("endpoint") == CURRENT).select("request_id", "batch_id")
    p = src.join(cur, "request_id").select(
        "request_id", "attempt", "batch_id", F.try_parse_json("json_str").alias("v")
    )
    return p.filter(F.schema_of_variant("v").startswith("OBJECT")).withColumn(
        "pid", F.struct("request_id", "attempt")
    )


# -- history and forecast replies ------------------------------------------

FORECAST_BODY_SCHEMA = (
    "location struct<name string, region string, country string>, "
    "forecast struct<forecastday array<struct<date string, "
    "day struct<maxtemp_c double, mintemp_c double, avgtemp_c double, totalprecip_mm double, "
    "maxwind_kph double, daily_will_it_rain bigint>, hour array<string>>>>"
)


def forecast_days(replies: DataFrame) -> DataFrame:
    """One row per (request, forecastday entry) of parsed history/forecast bodies.

    Bodies that do not parse or have no ``forecast.forecastday`` give no rows.
    """
    parsed = replies.withColumn("p", F.from_json("body", FORECAST_BODY_SCHEMA))
    days = parsed.select(
        "*", F.explode(F.col("p.forecast.forecastday")).alias("d")
    )
    return days.select(
        "request_id", "requested_at",
        F.col("p.location.name").alias("name"),
        F.col("p.location.region").alias("region"),
        F.col("p.location.country").alias("country"),
        F.try_to_date("d.date").alias("forecast_date"),
        F.col("d.day.maxtemp_c").alias("maxtemp_c"),
        F.col("d.day.mintemp_c").alias("mintemp_c"),
        F.col("d.day.avgtemp_c").alias("avgtemp_c"),
        F.col("d.day.totalprecip_mm").alias("totalprecip_mm"),
        F.col("d.day.maxwind_kph").alias("maxwind_kph"),
        F.col("d.day.daily_will_it_rain").alias("daily_will_it_rain"),
        F.when(F.col("d.hour").isNotNull(), F.size("d.hour")).cast("int").alias("hours"),
        location_key(F.col("p.location.name"), F.col("p.location.region"), F.col("p.location.country")).alias(
            "location_key"
        ),
    )


def filled_days(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """The summary that history replies give for each requested place and day.

    ``requests`` has ``name``, ``country`` and ``observation_date`` beside the
    columns of a history request. ``outcome`` is ``filled``, ``other_place`` if
    the reply describes another place, or ``failed``.
    """
    replies = request_outcomes(requests, attempts).select("request_id", "body")
    parsed = requests.join(replies, "request_id", "left").withColumn("p", F.from_json("body", FORECAST_BODY_SCHEMA))
    of_day = F.filter("p.forecast.forecastday", lambda d: F.try_to_date(d["date"]) == F.col("observation_date"))
    same = F.col("p.location.name").eqNullSafe(F.col("name")) & F.col("p.location.country").eqNullSafe(F.col("country"))
    outcome = F.when(F.col("d").isNull(), "failed").when(~same, "other_place").otherwise("filled")
    found = parsed.withColumn("d", F.get(of_day, F.lit(0))).withColumn("outcome", outcome)
    numbers = ("maxtemp_c", "mintemp_c", "avgtemp_c", "totalprecip_mm", "maxwind_kph")
    return found.select(
        "location_id", "observation_date", "outcome",
        *(F.when(F.col("outcome") == "filled", F.col(f"d.day.{n}")).alias(n) for n in numbers),
    )


def history_rows(days: DataFrame) -> DataFrame:
    """Landed history days in their published layout."""
    return days.select(
        "request_id", "name", "country", "forecast_date",
        "maxtemp_c", "mintemp_c", "avgtemp_c", "totalprecip_mm", "maxwind_kph", "hours",
    )


def forecast_rows(days: DataFrame) -> DataFrame:
    """Landed forecast days with their lead time from the request's UTC day."""
    from nimbus.functions.times import utc_date

    return days.select(
        "request_id", "name", "country", "forecast_date",
        F.datediff("forecast_date", utc_date("requested_at")).cast("int").alias("lead_days"),
        "maxtemp_c", "mintemp_c", "totalprecip_mm", "maxwind_kph", "daily_will_it_rain",
    )


def compare_with_observed(days: DataFrame, daily: DataFrame) -> DataFrame:
    """Pair landed days with observed daily maxima of the same place and date."""
    obs = daily.select(
        "location_key", F.col("observation_date").alias("forecast_date"), "max_temp_celsius"
    )
    j = days.join(obs, ["location_key", "forecast_date"])
    good = F.col("maxtemp_c").isNotNull() & ~F.isnan("maxtemp_c") & F.col(
        "max_temp_celsius"
    ).isNotNull() & ~F.isnan("max_temp_celsius")
    return j.filter(good)


def forecast_skill(pairs: DataFrame) -> DataFrame:
    """Pairs, mean absolute error and bias of forecast maxima per lead time."""
    d = F.col("maxtemp_c") - F.col("max_temp_celsius")
    return pairs.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(d)).alias("mae"),
        F.avg(d).alias("bias"),
    )
