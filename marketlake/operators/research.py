"""Research notes and analysis reports: validation and serial-id appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import blank_to_null, normalize_ticker, ustrip

NOTE, REPORT = "note", "report"

# The missing-field messages, in the order fields are checked.
TITLE_REQUIRED = "title is required"
NOTE_REQUIRED = "note is required"
ANALYSIS_REQUIRED = "analysis is required"
EMAIL_REQUIRED = "email is required"

LOG_COLUMNS = ["request_id", "kind", "id", "email", "symbol", "title", "body", "created_at", "reason"]


def required_reason(title, body, email, kind) -> "F.Column":
    """The first missing field's message, or null when all are present."""
    body_msg = F.when(kind == NOTE, F.lit(NOTE_REQUIRED)).otherwise(F.lit(ANALYSIS_REQUIRED))
    return (F.when(title.isNull(), F.lit(TITLE_REQUIRED))
             .when(body.isNull(), body_msg)
             .when(email.isNull(), F.lit(EMAIL_REQUIRED)))


def research_log_append(requests: DataFrame, max_note_id: int = 0, max_report_id: int = 0) -> DataFrame:
    """Validate requests and give accepted ones new serial ids above the stored maxima.

    Ids rise strictly with (submitted_at, request_id) within a kind.  They come
    from a range-partitioned sort plus ``monotonically_increasing_id`` (the
    partition index in the high bits), so no single task sees all rows; the
    ids are unique and ordered but not dense.
    """
    df = requests.dropDuplicates(["request_id"]).select(
        "request_id", "kind", "submitted_at",
        blank_to_null(ustrip("title")).alias("title"),
        blank_to_null(ustrip("body")).alias("body"),
        ustrip("email").alias("email"),
        normalize_ticker("symbol").alias("symbol"))
    reason = required_reason(F.col("title"), F.col("body"), blank_to_null(F.col("email")), F.col("kind"))
    df = df.withColumn("reason", reason)
    accepted = (df.where(F.col("reason").isNull())
                  .repartitionByRange("kind", "submitted_at", "request_id")
                  .sortWithinPartitions("kind", "submitted_at", "request_id")
                  .withColumn("_seq", F.monotonically_increasing_id()))
    base = F.when(F.col("kind") == NOTE, F.lit(max_note_id)).otherwise(F.lit(max_report_id))
    accepted = accepted.select(
        "request_id", "kind", (base + F.col("_seq") + 1).cast("bigint").alias("id"), "email",
        "symbol", "title", "body", F.col("submitted_at").alias("created_at"), "reason")
    rejected = df.where(F.col("reason").isNotNull()).select(
        "request_id", "kind", F.lit(None).cast("bigint").alias("id"), "email",
        F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("body"), F.lit(None).cast("timestamp").alias("created_at"),
        "reason")
    return accepted.unionByName(rejected).select(*LOG_COLUMNS)


def notes_rows(log: DataFrame) -> DataFrame:
    """Accepted notes in the stored notes shape."""
    return (log.where((F.col("kind") == NOTE) & F.col("id").isNotNull())
               .select("id", "email", "symbol", "title", F.col("body").alias("note"), "created_at"))


def reports_rows(log: DataFrame) -> DataFrame:
    """Accepted reports in the stored reports shape."""
    return (log.where((F.col("kind") == REPORT) & F.col("id").isNotNull())
               .select("id", "email", "symbol", "title", F.col("body").alias("analysis"), "created_at"))


def append_research(spark, requests: DataFrame, notes_path: str, reports_path: str) -> DataFrame:
    """Validate requests, append accepted notes and reports above the stored maximum ids.

    Returns the log of every request (accepted with its id, rejected with its reason).
    """
    from marketlake.schemas import NOTES, REPORTS
    from marketlake.sinks.tables import write_table
    from marketlake.sources.tables import read_parquet

    def max_id(path, schema) -> int:
        stored = read_parquet(spark, path, schema, missing_ok=True)
        value = stored.agg(F.max("id").alias("m")).first()["m"]
        return int(value or 0)

    log = research_log_append(requests, max_id(notes_path, NOTES), max_id(reports_path, REPORTS))
    from marketlake.session import scratch_path
    staged = scratch_path(spark, "research-log")
    log.write.mode("overwrite").parquet(staged)
    log = spark.read.parquet(staged)
    write_table(notes_rows(log), notes_path)
    write_table(reports_rows(log), reports_path)
    return log
