"""Bronze to silver: flatten, validate, quarantine and deduplicate.

All functions here are lazy DataFrame plans; the writing stage that persists
silver and the quarantine lives in :mod:`nimbus.plans.stages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.times import wall_time_ok_sql
from nimbus.operators.dedup import keep_first
from nimbus.operators.flatten import flatten
from nimbus.operators.rules import Rule, all_pass, all_pass_sql, failed_rules
from nimbus.plans.weather import (
    SILVER_COLUMNS,
    SILVER_FIELDS,
    SILVER_KEY,
    SILVER_RECENCY,
    SILVER_RULES,
)

# Extra rule: last_updated, when present, must be real local wall-clock text.
TIME_FORMAT_RULE = Rule.custom(
    "last_updated_format", "last_updated", "{c} IS NULL OR " + wall_time_ok_sql("{c}")
)
ALL_RULES: list[Rule] = SILVER_RULES + [TIME_FORMAT_RULE]
FAILED_RULES = "failed_rules"


def flatten_bronze(bronze: DataFrame) -> DataFrame:
    """The 37 silver columns of every bronze row (a NULL struct gives NULLs)."""
    return flatten(bronze, SILVER_FIELDS)


def validate(flat: DataFrame) -> DataFrame:
    """Flattened rows with ``failed_rules``: names of broken rules, sorted."""
    return flat.withColumn(FAILED_RULES, failed_rules(ALL_RULES))


def valid_rows(flat: DataFrame) -> DataFrame:
    """Rows that pass every rule; a NULL verdict is not a pass.

    Filters on the bare conjunction so the not-null and range checks on
    nested bronze fields can be pushed into the Parquet scan.
    """
    return flat.filter(all_pass(ALL_RULES))


def quarantine_rows(flat: DataFrame) -> DataFrame:
    """Rows failing at least one rule, with ``failed_rules``; repeats once.

    Exact repeated rows (a batch landed twice) collapse, so replaying a batch
    adds nothing. The complement of :func:`valid_rows`.
    """
    # Keep the verdict a plain negated conjunction under the deduplicating
    # aggregate and compute the rules array once, above it: this shape keeps
    # Catalyst's constraint inference linear in the number of rules.
    failing = flat.filter(F.expr(f"NOT coalesce({all_pass_sql(ALL_RULES)}, false)")).dropDuplicates()
    return validate(failing)


def dedup_batch(valid: DataFrame) -> DataFrame:
    """One valid row per (batch_id, name, last_updated_epoch) of each batch."""
    return keep_first(valid, ["batch_id"] + SILVER_KEY, ["localtime_epoch"])


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per silver key, the most recent reading winning.

    Recency is newest ingestion_timestamp, then greatest batch_id, then
    greatest localtime_epoch; any remaining tie keeps the row whose other
    columns are smallest, so exact repeats count once.
    """
    return keep_first(rows.select(*SILVER_COLUMNS), SILVER_KEY, SILVER_RECENCY)


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """The silver table that cleaning all of ``bronze`` produces."""
    return latest_per_key(valid_rows(flatten_bronze(bronze)))
