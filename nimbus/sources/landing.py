"""Landing replies as bronze: parse, stamp with lineage, append with evolution.

``land_bronze`` turns the successful current-conditions replies of a fetch
log into bronze rows shaped like the bronze table (``location`` and
``current`` structs plus lineage). The raw reply text is kept beside the
parsed structs so bronze preserves what the service sent.

``append_batches`` writes each batch as its own append with the schema
inferred from that batch alone. The warehouse reads all of them back as one
table: fields added later read as NULL in older batches and a field that is
integral in one batch and fractional in another widens to double.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.plans.weather import SOURCE_SYSTEM
from nimbus.session import write_and_read
from nimbus.sources import fetch, json_schema
from nimbus.sources.warehouse import Warehouse

# Payload fields as landed. Every number is read as double so that integral
# and fractional spellings of a value both parse, then cast to the bronze type.
_LOC_FIELDS = [
    ("name", "string"), ("region", "string"), ("country", "string"), ("lat", "double"),
    ("lon", "double"), ("tz_id", "string"), ("localtime", "string"), ("localtime_epoch", "bigint"),
]
_CUR_FIELDS = [
    ("last_updated", "string"), ("last_updated_epoch", "bigint"), ("temp_c", "double"),
    ("feelslike_c", "double"), ("humidity", "bigint"), ("cloud", "bigint"), ("uv", "double"),
    ("vis_km", "double"), ("condition", "struct<text:string,code:bigint>"), ("precip_mm", "double"),
    ("chance_of_rain", "bigint"), ("will_it_rain", "bigint"), ("chance_of_snow", "bigint"),
    ("will_it_snow", "bigint"), ("wind_dir", "string"), ("wind_degree", "bigint"),
    ("wind_kph", "double"), ("gust_kph", "double"), ("pressure_mb", "double"),
    ("dewpoint_c", "double"), ("wetbulb_c", "double"), ("diff_rad", "double"), ("dni", "double"),
    ("gti", "double"), ("short_rad", "double"),
    ("air_quality", "struct<co:double,pm2_5:double,us_epa_index:bigint>"),
]


def _lenient(t: str) -> str:
    return "double" if t == "bigint" else t.replace(":bigint", ":double")


def _parse_schema(fields, lenient: bool) -> str:
    return ", ".join(f"`{n}` {(_lenient(t) if lenient else t)}" for n, t in fields)


CURRENT_PARSE_SCHEMA = (
    f"location struct<{_parse_schema(_LOC_FIELDS, True)}>, current struct<{_parse_schema(_CUR_FIELDS, True)}>"
)


def _cast_struct(col: str, fields) -> F.Column:
    return F.struct(*[F.col(f"p.{col}.{n}").try_cast(t).alias(n) for n, t in fields])


def parse_current(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse current-conditions bodies into ``location`` and ``current`` structs.

    Rows whose body is not a JSON object get NULL structs.
    """
    p = df.withColumn("p", F.from_json(F.col(body_col), CURRENT_PARSE_SCHEMA))
    ok = F.col("p").isNotNull() & F.try_parse_json(F.col(body_col)).isNotNull()
    loc = F.when(ok & F.col("p.location").isNotNull(), _cast_struct("location", _LOC_FIELDS))
    cur = F.when(ok & F.col("p.current").isNotNull(), _cast_struct("current", _CUR_FIELDS))
    return p.withColumn("location", loc).withColumn("current", cur).drop("p")


def stamp_lineage(df: DataFrame, batch_id, ingestion_timestamp, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Add batch id, ingestion time and source system; nothing else changes."""
    return df.withColumns(
        {
            "batch_id": batch_id if isinstance(batch_id, F.Column) else F.lit(batch_id),
            "ingestion_timestamp": ingestion_timestamp,
            "source_system": F.lit(source_system),
        }
    )


def land_bronze(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Bronze rows from the current-conditions replies of a fetch log.

    One row per request whose outcome is success and whose body parses as a
    JSON object. ``ingestion_timestamp`` is the request's ``requested_at``, so
    replaying the same log lands the same rows.
    """
    replies = fetch.successful_replies(requests, attempts, fetch.CURRENT)
    parsed = parse_current(replies).filter(F.col("location").isNotNull() | F.col("current").isNotNull())
    return parsed.select(
        "request_id",
        "location",
        "current",
        F.col("requested_at").alias("ingestion_timestamp"),
        "batch_id",
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        F.col("body").alias("raw_json"),
    )


# -- evolving append --------------------------------------------------------

def batch_schemas(landed: DataFrame) -> DataFrame:
    """``fields`` of each batch: leaf paths and types of its payloads alone, as JSON text."""
    payloads = landed.select(F.struct("batch_id", "request_id").alias("pid"), F.parse_json("raw_json").alias("v"))
    fields = F.to_json(F.array_sort(F.collect_list(F.struct("path", "data_type"))))
    return json_schema.infer_batch_types(payloads).groupBy("batch_id").agg(fields.alias("fields"))


def append_batches(wh: Warehouse, name: str, landed: DataFrame) -> None:
    """Append each batch of ``landed`` with its own inferred payload schema, the earliest first.

    Batches of the same schema are parsed together. Only the distinct schemas
    and the list of files reach the driver.
    """
    # Landed once: what follows doesn't resolve outcomes again.
    landed = write_and_read(landed, "landed")
    schemas = write_and_read(batch_schemas(landed), "batch-schemas")
    lineage = ["request_id", "ingestion_timestamp", "batch_id", "source_system"]
    parts = []
    for row in schemas.select("fields").distinct().orderBy("fields").collect():
        schema = json_schema.struct_from_paths([(f["path"], f.get("data_type")) for f in json.loads(row["fields"])])
        rows = landed.join(schemas.where(F.col("fields") == F.lit(row["fields"])), "batch_id", "left_semi")
        parts.append(rows.select(*lineage, F.from_json("raw_json", schema).alias("p")).select(*lineage, "p.*"))
    if parts:
        wh.append_each(parts, name, "batch_id", "ingestion_timestamp")
