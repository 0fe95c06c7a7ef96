"""Executor-side fetching with a scripted transport (no network)."""

from pyspark.sql import functions as F

from nimbus.sources import fetch
from nimbus.sources.fetcher import attempt_requests

# Made-up replies per request text, in the order the service gives them.
SCRIPTS = {
    "a": [(429, "slow down"), (503, "<html>down</html>"), (200, '{"ok": 1}')],
    "b": [(500, "x"), (500, "x"), (500, "x"), (200, "never asked")],
    "c": [(401, '{"error": {"code": 2006}}'), (200, "never asked")],
    "d": ["timeout", (200, '{"ok": 2}')],
}


def scripted_transport(scripts):
    """A transport replaying ``scripts``; defined in a function so it pickles by value."""
    calls = {}

    def call(endpoint, params):
        step = calls.get(params["q"], 0)
        calls[params["q"]] = step + 1
        reply = scripts[params["q"]][step]
        if reply == "timeout":
            raise TimeoutError("made-up transport timeout")
        return reply

    return call


def test_attempt_log_and_outcomes(spark):
    reqs = spark.createDataFrame(
        [(1, "current.json", "a"), (2, "current.json", "b"), (3, "current.json", "c"), (4, "current.json", "d")],
        "request_id bigint, endpoint string, q string",
    )
    log = attempt_requests(reqs, scripted_transport(dict(SCRIPTS)), partitions=1, sleep=lambda s: None)
    rows = sorted((r["request_id"], r["attempt"], r["status_code"], r["error"]) for r in log.collect())
    assert rows == [
        (1, 1, 429, None), (1, 2, 503, None), (1, 3, 200, None),
        (2, 1, 500, None), (2, 2, 500, None), (2, 3, 500, None),
        (3, 1, 401, None),
        (4, 1, None, "TimeoutError"), (4, 2, 200, None),
    ]
    out = {r["request_id"]: (r["outcome"], r["attempts"], r["error"], r["wait_ms"])
           for r in fetch.request_outcomes(reqs, log).collect()}
    assert out == {
        1: ("success", 3, None, 2500), 2: ("failed", 3, "HTTP 500", 2500),
        3: ("failed", 1, "HTTP 401", 0), 4: ("success", 2, None, 1000),
    }
    assert log.filter(F.col("body").contains("never asked")).count() == 0
