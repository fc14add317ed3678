"""Service log archiving and log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playerlens.functions.time import timestamp_of_ms, utc_text


def archive_lines(logs: DataFrame, drop_prefix: str = "framework") -> tuple[DataFrame, DataFrame]:
    """(archived, set_aside). Archived rows have a catalog and a time and a
    catalog not starting with ``drop_prefix``; each becomes one formatted
    line ``time rid [path:line] level content`` filed under its UTC day
    (yyyyMMdd) and catalog. Rows lacking catalog or time are set aside."""
    ts = timestamp_of_ms("ts")
    line = F.concat(utc_text(ts, "yyyy-MM-dd HH:mm:ss,SSS"), F.lit(" "), F.col("rid"), F.lit(" ["),
                    F.col("rpath"), F.lit(":"), F.coalesce(F.col("rline").cast("string"), F.lit("")), F.lit("] "),
                    F.coalesce(F.col("level"), F.lit("")), F.lit(" "), F.col("content"))
    complete = F.col("catalog").isNotNull() & F.col("ts").isNotNull()
    archived = (logs.where(complete & ~F.col("catalog").startswith(drop_prefix))
                .select(utc_text(ts, "yyyyMMdd").alias("day"), "catalog", line.alias("line")))
    set_aside = logs.where(~complete)
    return archived, set_aside


def log_level_summary(logs: DataFrame) -> DataFrame:
    day = F.to_date(timestamp_of_ms("ts"))
    level = F.upper(F.regexp_replace(F.col("level"), r"^\s+|\s+$", ""))
    return (logs.groupBy(day.alias("day"), "catalog", level.alias("level"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("rid").alias("n_requests")))


def error_request_traces(logs: DataFrame) -> DataFrame:
    """Every line of each request that logged an error (level ERROR in any
    case, ignoring surrounding white space)."""
    is_error = F.upper(F.regexp_replace(F.col("level"), r"^\s+|\s+$", "")) == "ERROR"
    failing = logs.where(is_error).select("rid").distinct()
    return logs.join(failing, "rid", "left_semi").select(*logs.columns)
