"""Fetching with retry on executors.

The request table is spread over ``partitions`` tasks (which bounds the
number of concurrent connections) and each task calls the weather service
through a ``transport`` callable, retrying under the policy of
:mod:`nimbus.sources.fetch`. The result is an attempt log with the same
columns as the logged ``fetch_attempts`` table, so outcomes, landing and
audits run on it unchanged. Task retries may repeat requests; land the log
once (write it) before deriving anything from it.

``transport(endpoint, params) -> (status_code, body)`` may raise on a
transport error. It holds any access key itself, so keys never reach the
log: a failed attempt records only the error's class name. A transport that
answers from a record may return the recorded error text as a third value.

:func:`replay_requests` sends requests through the same fetcher, answered by
recorded replies instead of the service.
"""

from __future__ import annotations

import itertools
import time
import urllib.error
import urllib.parse
import urllib.request
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.sources.fetch import MAX_ATTEMPTS, RETRYABLE_STATUSES

ATTEMPT_SCHEMA = (
    "request_id bigint, attempt int, status_code int, error string, elapsed_ms int, "
    "received_at timestamp, body string"
)
BACKOFF_BASE = 1.5


def http_transport(base_url: str, api_key: str, timeout: float = 10.0) -> Callable:
    """A transport over HTTP GET with the standard library."""

    def call(endpoint: str, params: dict):
        query = urllib.parse.urlencode({**params, "key": api_key})
        try:
            with urllib.request.urlopen(f"{base_url}/{endpoint}?{query}", timeout=timeout) as r:
                return r.status, r.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")

    return call


def _params(row) -> dict:
    p = {"q": row.q}
    if getattr(row, "dt", None) is not None and not pd.isna(row.dt):
        p["dt"] = row.dt
    if getattr(row, "days", None) is not None and not pd.isna(row.days):
        p["days"] = int(row.days)
    return p


def attempt_requests(
    requests: DataFrame,
    transport: Callable,
    partitions: int,
    max_attempts: int = MAX_ATTEMPTS,
    retryable=RETRYABLE_STATUSES,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Run every request on executors and return one row per attempt made.

    ``requests`` needs ``request_id, endpoint, q`` and optionally ``dt`` and
    ``days``. Status 200 ends a request; a retryable status or a transport
    error waits ``1.5 ** (k - 1)`` seconds after attempt k and retries; any
    other status ends it at once; at most ``max_attempts`` attempts are made.
    """
    cols = [c for c in ("request_id", "endpoint", "q", "dt", "days") if c in requests.columns]
    run = _attempts(lambda row: transport, max_attempts, set(retryable), sleep)
    return requests.select(*cols).repartition(partitions).mapInPandas(run, ATTEMPT_SCHEMA)


def _attempts(transport_for: Callable, max_attempts: int, retry: set[int], sleep: Callable[[float], None]) -> Callable:
    """The attempts of each request of a batch; ``transport_for`` gives a request's transport."""

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                params, transport = _params(row), transport_for(row)
                for k in range(1, max_attempts + 1):
                    t0 = time.monotonic()
                    try:
                        status, body, *error = transport(row.endpoint, dict(params))
                    except Exception as e:
                        status, body, error = None, None, [type(e).__name__]
                    out.append(
                        (row.request_id, k, status, error[0] if error else None, int((time.monotonic() - t0) * 1000),
                         pd.Timestamp.now(tz="UTC").tz_localize(None), body)
                    )
                    if status == 200 or (status is not None and status not in retry):
                        break
                    if k < max_attempts:
                        sleep(BACKOFF_BASE ** (k - 1))
            yield pd.DataFrame(
                out, columns=["request_id", "attempt", "status_code", "error", "elapsed_ms", "received_at", "body"]
            ).astype({"status_code": "Int32", "attempt": "int32", "elapsed_ms": "int32"})

    return run


def _recorded(row) -> Callable:
    """A transport that gives one recorded reply after the other, then none."""
    replies = {} if row.replies is None else {r["attempt"]: r for r in row.replies}
    attempts = itertools.count(1)

    def call(endpoint: str, params: dict):
        reply = replies.get(next(attempts))
        return (None, None, None) if reply is None else (reply["status_code"], reply["body"], reply["error"])

    return call


def replay_requests(requests: DataFrame, replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The attempts of ``requests`` when recorded ``replies`` answer them.

    Attempt n gets the reply with the request's ``endpoint``, ``q`` and ``dt``
    (NULL counts as an empty text) and attempt n; without one, no reply comes.
    Repeated replies count once, and there are no waits.
    """
    dt = F.coalesce("dt", F.lit("")) if "dt" in requests.columns else F.lit("")
    wanted = requests.select("request_id", "endpoint", "q", dt.alias("dt"))
    reply = F.struct("attempt", "status_code", "error", "body")
    per_request = (
        replies.where(F.col("attempt") <= max_attempts)
        .select("endpoint", "q", F.coalesce("dt", F.lit("")).alias("dt"), reply.alias("reply"))
        .dropDuplicates()
        .groupBy("endpoint", "q", "dt").agg(F.collect_list("reply").alias("replies"))
    )
    run = _attempts(_recorded, max_attempts, set(RETRYABLE_STATUSES), lambda seconds: None)
    return wanted.join(per_request, ["endpoint", "q", "dt"], "left").mapInPandas(run, ATTEMPT_SCHEMA)
