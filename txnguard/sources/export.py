"""The CSV export of transactions: reading, validating and quarantining rows.

Fields are bound by header name, never by position, and every field is read
as text. Validation then types the eleven fields; rows that fail go to a
quarantine with the first failing field instead of stopping the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnguard import schemas
from txnguard.functions import parsing

# Columns that locate a row in its source file; kept by the readers so that
# ids and file order can be derived without another pass.
POSITION = ["_file", "_row"]


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported CSV files, binding the eleven fields by header name.

    A missing path is an error. Empty fields are null. Columns outside the
    eleven are dropped; a missing one is an error, and so are files of one
    folder whose headers differ. A line with too many or
    too few fields is kept as read (extra fields dropped, missing ones null)
    so that validation sends it to the quarantine rather than failing the load.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("mode", "PERMISSIVE").option("enforceSchema", False).csv(path))
    missing = [c for c in schemas.EXPORT_FIELDS if c not in raw.columns]
    if missing:
        raise ValueError(f"export lacks fields: {missing}")
    rows = raw.select(
        *[F.col(c).cast("string") for c in schemas.EXPORT_FIELDS],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    # A split of a file is read as one contiguous run of a task's rows, so a
    # row's place in its file is the rows of earlier splits plus its place in
    # the split. The table of splits is small: one row per split.
    splits = rows.groupBy("_file", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per split: bounded by the file listing the driver already holds.
    return (rows.join(F.broadcast(splits), ["_file", "_block"])
            .select(*schemas.EXPORT_FIELDS, "_file",
                    (F.col("_before") + F.col("_seq") - F.col("_first")).alias("_row")))


def read_export_table(spark: SparkSession, path: str) -> DataFrame:
    """Read export rows already split into string fields, stored as Parquet.

    Each row keeps its file and its 0-based position within the file.
    """
    raw = spark.read.parquet(path)
    missing = [c for c in schemas.EXPORT_FIELDS if c not in raw.columns]
    if missing:
        raise ValueError(f"export lacks fields: {missing}")
    return raw.select(
        *[F.col(c).cast("string") for c in schemas.EXPORT_FIELDS],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def _failure_reason() -> F.Column:
    reason = None
    for name in schemas.VALIDATION_ORDER:
        kind = "int" if name in schemas.INT_FIELDS else "double"
        failure = parsing.field_failure(F.col(name), kind)
        text = F.concat(failure, F.lit(" " + name))
        reason = text if reason is None else F.coalesce(reason, text)
    return reason


def with_validation(raw: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing field, or null for a valid row."""
    return raw.withColumn("reason", _failure_reason())


def typed_fields() -> list:
    cols = []
    for name in schemas.EXPORT_FIELDS:
        if name in schemas.INT_FIELDS:
            cols.append(parsing.parse_int(F.col(name)).alias(name))
        elif name in schemas.DOUBLE_FIELDS:
            cols.append(parsing.parse_double(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return cols


def validate(raw: DataFrame, keep_position: bool = False) -> DataFrame:
    """The rows whose numeric fields are all valid, with the eleven fields typed.

    Strings pass unchanged; repeated rows stay repeated.
    """
    valid = with_validation(raw).where(F.col("reason").isNull())
    extra = [c for c in POSITION if keep_position and c in raw.columns]
    return valid.select(*typed_fields(), *extra)


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (typed, with their position) and quarantined rows of a checked export.

    ``checked`` carries ``reason`` from ``with_validation``, for instance from
    a written copy, so the export itself is parsed only once.
    """
    valid = (checked.where(F.col("reason").isNull())
             .select(*typed_fields(), *[c for c in POSITION if c in checked.columns]))
    rejected = checked.where(F.col("reason").isNotNull()).select(*schemas.EXPORT_FIELDS, "reason")
    return valid, rejected


def quarantine(raw: DataFrame) -> DataFrame:
    """The rows that fail validation, as text, with the first failing field."""
    return (with_validation(raw).where(F.col("reason").isNotNull())
            .select(*schemas.EXPORT_FIELDS, "reason"))


def number_rows(raw: DataFrame, n: int = 0) -> DataFrame:
    """The first ``n`` rows in file order (files by name, rows within a file), with their position in their file.

    ``n <= 0`` keeps every row. Each row gets ``row_number``, its 1-based
    position. Positions come from per-file row counts and a running sum over
    the list of files (one row per file, in one task), so no task sees more
    than its own split of the rows; with ``n > 0`` only the files holding the
    first ``n`` rows are read again.
    """
    files = (raw.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_name", F.element_at(F.split("_file", "/"), -1)))
    order = Window.orderBy("_name", "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_rows").over(order), F.lit(0)).alias("_before"))
    source = raw
    if n > 0:
        # Only files starting before row n hold wanted rows; naming them lets
        # the scan skip every other file. The list is bounded by the listing.
        offsets = offsets.where(F.col("_before") < F.lit(n))
        wanted = [r["_file"] for r in offsets.select("_file").collect()]
        source = raw.where(F.col("_file").isin(wanted))
    # One row per file, a size bounded by the listing the driver already
    # holds, so the offsets are broadcast rather than shuffling every row.
    numbered = (source.join(F.broadcast(offsets), "_file")
                .withColumn("row_number", (F.col("_before") + F.col("_row") + 1).cast("long")))
    if n > 0:
        numbered = numbered.where(F.col("row_number") <= F.lit(n))
    return numbered.select("row_number", *schemas.EXPORT_FIELDS, *POSITION)


def first_rows(raw: DataFrame, n: int = 0) -> DataFrame:
    """The first ``n`` rows in file order, or all if ``n`` is 0 or less, numbered from 1 in ``row_number``."""
    return number_rows(raw, n).select("row_number", *schemas.EXPORT_FIELDS)


# DuckDB SQL stating validation over a view ``txn_csv``: the first failing
# numeric field, in validation order, or null for a valid row.
_INT_OK = "regexp_full_match(trim({c}), '[+-]?[0-9]+') AND TRY_CAST(trim({c}) AS INTEGER) IS NOT NULL"
_DEC_OK = ("regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
           "AND isfinite(TRY_CAST(trim({c}) AS DOUBLE))")


def _reason_sql() -> str:
    arms = []
    for name in schemas.VALIDATION_ORDER:
        ok = (_INT_OK if name in schemas.INT_FIELDS else _DEC_OK).format(c=f'"{name}"')
        arms.append(f"WHEN \"{name}\" IS NULL THEN 'missing {name}' WHEN NOT ({ok}) THEN 'bad {name}'")
    return "CASE " + " ".join(arms) + " END"


CHECKED_EXPORT_SQL = f"SELECT *, {_reason_sql()} AS reason FROM txn_csv"

VALIDATE_TRANSACTIONS_CSV_SQL = f"""
SELECT CAST(trim(step) AS INTEGER) AS step, "type", CAST(trim(amount) AS DOUBLE) AS amount, nameOrig,
       CAST(trim(oldbalanceOrg) AS DOUBLE) AS oldbalanceOrg, CAST(trim(newbalanceOrig) AS DOUBLE) AS newbalanceOrig,
       nameDest, CAST(trim(oldbalanceDest) AS DOUBLE) AS oldbalanceDest,
       CAST(trim(newbalanceDest) AS DOUBLE) AS newbalanceDest,
       CAST(trim(isFraud) AS INTEGER) AS isFraud, CAST(trim(isFlaggedFraud) AS INTEGER) AS isFlaggedFraud
FROM ({CHECKED_EXPORT_SQL}) WHERE reason IS NULL
"""

QUARANTINE_TRANSACTIONS_CSV_SQL = f"""
SELECT step, "type", amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest,
       isFraud, isFlaggedFraud, reason
FROM ({CHECKED_EXPORT_SQL}) WHERE reason IS NOT NULL
"""

EVENT_TIME_FROM_STEP_SQL = f"""
SELECT *, TIMESTAMP '2026-04-01 00:00:00' + step * INTERVAL 1 HOUR AS event_time
FROM ({VALIDATE_TRANSACTIONS_CSV_SQL})
"""
