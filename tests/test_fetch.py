"""Retry-policy outcomes against a direct Python statement of the policy."""

import random

from nimbus.sources import fetch

RETRY = {429, 500, 502, 503, 504}


def policy(attempts):
    """Brute-force outcome of one request from its {attempt: (status, error, body)}."""
    made = 0
    for k in (1, 2, 3):
        if k not in attempts:
            break
        made = k
        status = attempts[k][0]
        if status is not None and status not in RETRY:
            break
    if made == 0:
        return ("failed", 0, None, None, None, 0)
    status, err, body = attempts[made]
    ok = status == 200
    error = None if ok else (err if status is None else f"HTTP {status}")
    wait = {1: 0, 2: 1000, 3: 2500}[made]
    return ("success" if ok else "failed", made, status, body if ok else None, error, wait)


def test_outcomes_match_policy(spark):
    # Made-up attempt logs: random statuses, error texts and bodies.
    rng = random.Random(3)
    statuses = [200, 200, 200, 429, 500, 502, 503, 504, 401, 403, 400, None]
    reqs, atts, expected = [], [], {}
    for rid in range(1, 400):
        reqs.append((rid, "b", "current.json"))
        if rid % 7 == 0:
            reqs.append((rid, "b", "current.json"))  # a repeated log row
        n = rng.choice([0, 1, 2, 3, 3, 5])
        log = {}
        for k in range(1, n + 1):
            s = rng.choice(statuses)
            log[k] = (s, "timeout" if s is None else None, f"body-{rid}-{k}" if s == 200 else "oops")
        for k, (s, e, b) in log.items():
            atts.append((rid, k, s, e, b))
            if rng.random() < 0.2:
                atts.append((rid, k, s, e, b))  # a copy of the same attempt
        expected[rid] = policy(log)
    rng.shuffle(atts)
    rq = spark.createDataFrame(reqs, "request_id bigint, batch_id string, endpoint string")
    at = spark.createDataFrame(atts, "request_id bigint, attempt int, status_code int, error string, body string")
    got = {
        r["request_id"]: (r["outcome"], r["attempts"], r["final_status"], r["body"], r["error"], r["wait_ms"])
        for r in fetch.request_outcomes(rq, at).collect()
    }
    assert got == expected


def test_request_sets(spark):
    locs = spark.createDataFrame(
        [(1, " london ", True), (2, "Paris", False), (3, "48.8,2.3", True)],
        "location_id bigint, q string, enabled boolean",
    )
    assert sorted(r["q"] for r in fetch.current_requests(locs).collect()) == [" london ", "48.8,2.3"]
    hist = fetch.history_requests(locs, "2025-03-01", "2025-03-07").collect()
    assert len(hist) == 14 and {r["dt"] for r in hist} == {f"2025-03-0{d}" for d in range(1, 8)}
    assert {r["days"] for r in fetch.forecast_requests(locs).collect()} == {3}
