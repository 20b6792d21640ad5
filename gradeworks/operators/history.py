"""Version history of raw mark rows.

Each valid row gets a business key (student and semester) and a content
hash.  The history keeps a row only when its (key, hash) pair has not been
seen in an earlier upload, so replaying an upload adds nothing and a
correction adds a new version.  The current row per key is the most
recently loaded version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeworks.functions.text import double_text
from gradeworks.session import materialize
from gradeworks.sources.tables import MARK_SOURCE_COLUMNS

HASH_SEPARATOR = "|"
KEY_COLUMNS = ["student_id", "semester"]
VERSION_COLUMNS = ["business_key", "record_hash"]
SLICE_ROWS = 1_000_000
# Up to so many uploads (under 100 MB), every task gets them all.
SMALL_UPLOADS = 1_000_000


def _as_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType.simpleString()
    col = F.col(name)
    if dtype in ("double", "float"):
        return double_text(col.cast("double"))
    return col.cast("string")


def fingerprint_rows(df: DataFrame) -> DataFrame:
    """Add ``business_key`` and ``record_hash`` (lower-case hex MD5).

    The key hashes student_id and semester; the content hash hashes the
    twelve source columns in order, then semester.  Values are joined by
    '|' with NULLs skipped, as ``concat_ws`` does.
    """
    content = F.md5(F.concat_ws(
        HASH_SEPARATOR, *[_as_text(df, c) for c in MARK_SOURCE_COLUMNS + ["semester"]]))
    return add_key(df).withColumn("record_hash", content)


def add_key(df: DataFrame) -> DataFrame:
    """Add ``business_key`` alone."""
    return df.withColumn("business_key", F.md5(F.concat_ws(HASH_SEPARATOR, *[_as_text(df, c) for c in KEY_COLUMNS])))


def stamp_ingestion(df: DataFrame, clock, stage: str = "staging") -> DataFrame:
    """Lineage columns of an ingested row: when, from which file, for which semester, at which stage."""
    return df.withColumns({
        "_ingestion_ts": F.lit(clock).cast("timestamp"),
        "_source_file": F.col("source_file"),
        "_semester": F.col("semester"),
        "_pipeline_stage": F.lit(stage),
    })


def stamp_batch(df: DataFrame) -> DataFrame:
    """Load columns of the history: time, UTC date and batch id of the upload."""
    return df.withColumns({
        "bronze_loaded_at": F.col("loaded_at"),
        # The UTC calendar date, whatever the session's time zone.
        "bronze_loaded_date": F.date_from_unix_date(
            F.floor(F.unix_seconds(F.col("loaded_at")) / 86400).cast("int")),
        "bronze_batch_id": F.col("batch_id"),
    })


def upload_order(rows: DataFrame, order: str = "seq") -> DataFrame:
    """Each upload's smallest ``order``, as ``_upload_order``.

    The table is written first and its rows are counted.  Up to ``SMALL_UPLOADS``
    of them are sent to every task, so a join does not move the wide mark rows,
    whatever size Spark is set to broadcast by itself.
    """
    uploads = materialize(rows.groupBy("batch_id").agg(F.min(order).alias("_upload_order")), "upload_order")
    return F.broadcast(uploads) if uploads.count() <= SMALL_UPLOADS else uploads


def missing_rows(staged: DataFrame, history: DataFrame) -> DataFrame:
    """The fingerprinted rows of ``staged`` that ``history`` lacks, by version and upload.

    Only keys and hashes are compared.  The few rows found missing are then
    looked up, so a replay moves no wide row.
    """
    version = [*KEY_COLUMNS, "record_hash"]
    held = history.select(*[F.col(c).alias(f"_{c}") for c in [*version, "batch_id", "seq"]])
    same_version = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in version]
    same_upload, same_row = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("batch_id", "seq")]
    missing = materialize(staged.select(*version, "batch_id", "seq").join(
        held, [*same_version, ~same_upload | same_row], "left_anti").distinct(), "missing_rows")
    same = [staged[c].eqNullSafe(missing[c]) for c in missing.columns]
    return staged.join(missing, same, "left_semi")


def new_versions(staged: DataFrame, history: DataFrame | None = None, order: str = "seq",
                 rows: int | None = None) -> DataFrame:
    """Rows of ``staged`` that the history must append.

    A version (student, semester and content hash) that another upload brought to
    ``history`` is skipped.  Of an upload the history already holds, only rows
    it lacks are added: a replay adds nothing, while a load that stopped
    partway, or an upload that arrives in parts, is completed.
    Among the uploads of ``staged`` (ordered by each upload's smallest ``order``)
    only the first upload holding a version keeps it, with all its repeats.

    Rows move once, by student and semester, and are hashed after that.  Later
    steps per student and semester find them in place.  For rows that are to be
    stored by semester, give the number of ``rows`` in ``staged``: a semester's
    students then stay together in slices, one for each million rows.
    """
    uploads = upload_order(staged, order)
    if history is not None:
        staged = missing_rows(fingerprint_rows(staged) if "record_hash" not in staged.columns else staged, history)
    placed, keys = staged.join(uploads, "batch_id"), KEY_COLUMNS
    if rows is None:
        placed = placed.repartition(*keys)
    else:
        slices = F.lit(1 + rows // SLICE_ROWS)
        placed = placed.withColumn("_slice", F.pmod(F.xxhash64("student_id"), slices)).repartition("semester", "_slice")
        keys = ["_slice", *keys]
    placed = fingerprint_rows(placed) if "record_hash" not in placed.columns else placed
    version = Window.partitionBy(*keys, "record_hash")
    kept = placed.withColumn("_first", F.min("_upload_order").over(version)).filter("_upload_order = _first")
    return stamp_batch(kept.drop("_upload_order", "_first", "_slice"))


HISTORY_COLUMNS = [
    "seq", "batch_id", "source_file", "semester", "loaded_at", *MARK_SOURCE_COLUMNS,
    "bronze_loaded_at", "bronze_loaded_date", "bronze_batch_id", "business_key", "record_hash",
]


RECENCY = ["bronze_loaded_at", "seq", "record_hash"]


def latest_per_key(history: DataFrame, recency: list[str] | None = None) -> DataFrame:
    """The most recently loaded row per (student_id, semester).

    Recency is ``bronze_loaded_at``, then ``seq``, then ``record_hash``
    (all descending).  Identical repeated rows collapse into one.  Spark
    plans the top-1 filter as a partial group limit before the shuffle, so
    each task sends at most one row per key: a hot student moves no more
    data than any other.
    """
    recency = recency or RECENCY
    order = Window.partitionBy(*KEY_COLUMNS).orderBy(*[F.desc(c) for c in recency])
    return history.withColumn("_rank", F.row_number().over(order)) \
        .filter(F.col("_rank") == 1).drop("_rank")


def current_row_changes(history: DataFrame, arrival: str = "arrival") -> DataFrame:
    """The rows of ``history`` that became current when their upload arrived.

    ``arrival`` orders the uploads.  Each upload's newest row per student and
    semester counts if no earlier upload brought a newer one.  Rows are first
    cut to one per key and upload, so a window holds at most one row for each
    upload of a semester.
    """
    fields = [c for c in history.columns if c not in [*KEY_COLUMNS, "batch_id", arrival, *RECENCY]]
    newest = history.groupBy(*KEY_COLUMNS, "batch_id", arrival).agg(
        F.max(F.struct(*RECENCY, F.struct(*fields).alias("rest"))).alias("row"))
    earlier = Window.partitionBy(*KEY_COLUMNS).orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    rank = F.struct(*[F.col(f"row.{c}") for c in RECENCY])
    judged = newest.withColumn("rank", rank).withColumn("before", F.max("rank").over(earlier))
    return judged.filter(F.col("before").isNull() | (F.col("rank") > F.col("before"))).select(
        *KEY_COLUMNS, "batch_id", arrival, *[f"row.{c}" for c in RECENCY], "row.rest.*")


def dedup_stats(history: DataFrame) -> DataFrame:
    """Rows removed and kept when only the latest row per key is retained."""
    per_key = history.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
                       F.count(F.lit(1)).alias("rows_kept")) \
        .select((F.col("total") - F.col("rows_kept")).alias("rows_removed"), "rows_kept")


def rows_per_semester(history: DataFrame) -> DataFrame:
    return history.groupBy("semester").agg(F.count(F.lit(1)).alias("rows"))


def load_history(history: DataFrame, last: int = 5) -> DataFrame:
    """The ``last`` most recent loads that added rows, newest first."""
    loads = history.groupBy("bronze_batch_id").agg(
        F.max("bronze_loaded_at").alias("bronze_loaded_at"),
        F.count(F.lit(1)).alias("rows_added"))
    top = loads.orderBy(F.desc("bronze_loaded_at"), F.desc("bronze_batch_id")).limit(last)
    # At most ``last`` rows remain, so numbering them in one partition is cheap.
    order = Window.orderBy(F.desc("bronze_loaded_at"), F.desc("bronze_batch_id"))
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      "bronze_batch_id", "bronze_loaded_at", "rows_added")


def upload_quality(marks: DataFrame) -> DataFrame:
    """Per upload: rows, invalid rows and share, repeated deliveries, versions kept.

    ``repeated_rows`` counts extra copies of a row (same seq delivered
    again); ``new_versions`` counts the rows the history keeps from the
    upload and ``resent_rows`` the valid rows whose content an earlier
    upload already brought.  Each figure is a two-level aggregate, so a
    large upload spreads over many tasks.
    """
    from gradeworks.functions.numeric import pct_half_up
    from gradeworks.operators.validation import validate_marks

    annotated = validate_marks(marks)
    per_seq = annotated.groupBy("batch_id", "seq").agg(
        F.count(F.lit(1)).alias("_copies"), F.count_if("is_valid").alias("_valid"),
        F.max("semester").alias("_semester"), F.max("loaded_at").alias("_loaded_at"),
        F.max("source_file").alias("_source_file"))
    per_upload = per_seq.groupBy("batch_id").agg(
        F.max("_semester").alias("semester"), F.max("_loaded_at").alias("loaded_at"),
        F.max("_source_file").alias("source_file"),
        F.sum("_copies").alias("rows"), F.sum("_valid").alias("valid_rows"),
        F.sum(F.col("_copies") - 1).alias("repeated_rows"))
    valid = annotated.filter("is_valid").drop("errors", "is_valid")
    kept = new_versions(valid).groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_versions"))
    out = per_upload.join(kept, "batch_id", "left").withColumn(
        "new_versions", F.coalesce("new_versions", F.lit(0)).cast("long"))
    return out.select(
        "batch_id", "semester", "loaded_at", "source_file", "rows", "valid_rows",
        (F.col("rows") - F.col("valid_rows")).alias("invalid_rows"),
        pct_half_up(F.col("rows") - F.col("valid_rows"), F.col("rows"), 1).alias("invalid_pct"),
        "repeated_rows", "new_versions",
        (F.col("valid_rows") - F.col("new_versions")).alias("resent_rows"))


def most_rejected_uploads(marks: DataFrame) -> DataFrame:
    """In each semester the upload with the most invalid rows, a repeated row counted once.

    Ties go to the smaller ``batch_id``; a semester without invalid rows has none.
    """
    from gradeworks.operators.validation import validate_marks

    rejected = validate_marks(marks).filter(~F.col("is_valid")).groupBy("semester", "batch_id") \
        .agg(F.count_distinct("seq").alias("_rows"))
    return rejected.groupBy("semester").agg(
        F.min_by("batch_id", F.struct(-F.col("_rows"), "batch_id")).alias("batch_id"))
