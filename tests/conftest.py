import math
import os
import tempfile
import time
from collections import defaultdict
from datetime import date, datetime, timezone

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[*]")
        .appName("nimbus-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nimbus-test-ckpt-"))
    yield s


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple(("f",) if isinstance(x, float) else x for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol + 1e-9 * max(abs(a), abs(b))
    return a == b


def assert_same_rows(left, right, tol=0.0101):
    """Multiset equality of two row lists, floats compared with a tolerance."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    groups = defaultdict(list)
    for r in right:
        groups[_key(r)].append(r)
    for r in left:
        cands = groups.get(_key(r))
        assert cands, f"no counterpart for {r}"
        for i, c in enumerate(cands):
            if all(_close(a, b, tol) for a, b in zip(r, c)):
                cands.pop(i)
                break
        else:
            raise AssertionError(f"no close counterpart for {r}; candidates {cands[:2]}")


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]
