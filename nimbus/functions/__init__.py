"""Column-level functions: keys, wall-clock times and rounding."""

from nimbus.functions.keys import location_key
from nimbus.functions.rounding import round2
from nimbus.functions.times import (
    epoch_utc_date,
    seconds_between,
    utc_date,
    utc_instant,
    wall_date,
    wall_time_ok,
    wall_timestamp,
)

__all__ = [
    "location_key", "round2", "epoch_utc_date", "seconds_between", "utc_date",
    "utc_instant", "wall_date", "wall_time_ok", "wall_timestamp",
]
