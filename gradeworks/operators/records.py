"""Keyed change batches for the score table and the student roster.

A batch of create, patch and delete requests must leave the tables as if
the requests had been applied one at a time in ``seq`` order.  Instead of
looping over requests, each operator derives the state every request sees
from set-based scans and aggregates:

* scores: each delete starts an epoch in which the student has no live row
  until the epoch's first valid create; the latest earlier delete is found
  with a bucketed keyed scan and each epoch's first create by an aggregate;
* roster: e-mail uniqueness couples students, so students linked by a shared
  e-mail form a group.  Each task applies the requests of many groups in
  order.  A group too large for one task is decided in rounds instead: all
  requests are judged at once, given the decisions of the round before,
  until none changes.  A decision depends on earlier requests only, so this
  ends with the sequential result.  Each round's decisions are written to
  the shared folder, which cuts the lineage.

Rejected requests keep an outcome that says why.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.text import strip_whitespace
from gradeworks.session import materialize
from gradeworks.operators.grading import SERVICE_COLUMNS, service_scores
from gradeworks.operators.ordered import last_before, next_after, sum_before
from gradeworks.operators.validation import (
    SCORE_ENTRY_RANGES,
    blank_after_trim,
    error_list,
    score_entry_rules,
    stored_mark,
)
from gradeworks.sources.tables import SCORE_MARK_COLUMNS, SCORE_RECORD_COLUMNS, STUDENT_COLUMNS

SCORE_PATCH_FIELDS = [*SCORE_MARK_COLUMNS, "lectures_attended", "labs_attended"]
STUDENT_PATCH_FIELDS = ["name", "age", "gender", "email", "previous_gpa", "status"]
DEFAULT_ROLE = "student"
DEFAULT_STATUS = "active"


def is_live(col: Column) -> Column:
    """A row is live when ``is_deleted`` is false; NULL is not live."""
    return F.coalesce(col == F.lit(False), F.lit(False))


def _next_id_base(table: DataFrame) -> int:
    """Largest id in use; new rows get ``base + seq``, unique and unused."""
    row = table.agg(F.max("id")).first()
    return int(row[0] or 0)


def _fold_patches(patches: DataFrame, target: str, fields: list[str]) -> DataFrame:
    """Per target row: the latest non-NULL value of each field, and the last patch time."""
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_p_{f}")
            for f in fields]
    aggs.append(F.max_by("requested_at", "seq").alias("_p_updated_at"))
    return patches.groupBy(target).agg(*aggs)


def _apply_folds(table: DataFrame, folds: DataFrame, fields: list[str],
                 deleted_ids: DataFrame) -> DataFrame:
    merged = table.join(folds, "id", "left").join(
        deleted_ids.withColumn("_deleted", F.lit(True)), "id", "left")
    updates = {f: F.coalesce(F.col(f"_p_{f}"), F.col(f)) for f in fields}
    updates["updated_at"] = F.coalesce(F.col("_p_updated_at"), F.col("updated_at"))
    updates["is_deleted"] = F.when(F.col("_deleted"), F.lit(True)).otherwise(F.col("is_deleted"))
    return merged.withColumns(updates).select(*table.columns)


# --------------------------------------------------------------------- scores

@dataclass
class ScoreChanges:
    """Result of a score batch: the next table and one outcome per request.

    The judged batch is kept in memory (spilling to disk) while the results
    are written; call ``release`` once they are.
    """

    table: DataFrame
    outcomes: DataFrame
    created: DataFrame  # the inserted rows, with their request's seq and time
    kept: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        for df in self.kept:
            df.unpersist()


def score_patch_checks(requests: DataFrame) -> DataFrame:
    """Add ``_has_fields`` and ``_in_range`` for patch requests."""
    has_fields = F.lit(False)
    for f in SCORE_PATCH_FIELDS:
        has_fields = has_fields | F.col(f).isNotNull()
    in_range = F.lit(True)
    for r in SCORE_ENTRY_RANGES:
        col = F.col(r.column)
        in_range = in_range & (col.isNull() | ((col >= r.low) & (col <= r.high)))
    return requests.withColumns({"_has_fields": has_fields, "_in_range": in_range})


def apply_score_changes(records: DataFrame, requests: DataFrame) -> ScoreChanges:
    """Apply score create, patch and delete requests in ``seq`` order.

    create: needs the entry rules; stored marks are rounded to one place;
    rejected while the student holds a live row, allowed after a delete.
    patch: on the live row; non-NULL marks and attendance replace the
    stored values unrounded; rejected when a mark leaves its range.
    delete: marks the live row deleted.  The service columns are computed
    from each row's final marks.
    """
    reqs = requests.filter(F.col("op").isin("create", "patch", "delete"))
    # Entry rules and stored (rounded) marks, kept beside the raw values
    # that patches use.
    reqs = reqs.withColumns({
        "errors": error_list(score_entry_rules()),
        **{f"_stored_{c}": stored_mark(c) for c in SCORE_PATCH_FIELDS},
    }).withColumn("is_valid", F.size("errors") == 0)
    reqs = score_patch_checks(reqs)

    live = records.filter(is_live(F.col("is_deleted"))) \
        .groupBy("student_id").agg(F.max("id").alias("_initial_live_id"))
    reqs = reqs.join(live, "student_id", "left")

    # Every delete (applied or not) leaves the student without a live row,
    # so the requests between two deletes form an epoch: the row is dead at
    # the epoch's start (live only for the first epoch of a student who
    # starts with a live row) and the epoch's first valid create revives it.
    keyed = reqs.filter(F.col("student_id").isNotNull())
    keyed = last_before(keyed, ["student_id"], "seq",
                        F.when(F.col("op") == "delete", F.col("seq")), "_epoch")
    keyed = keyed.withColumn("_epoch", F.coalesce("_epoch", F.lit(-1).cast("long")))
    revivals = keyed.filter((F.col("op") == "create") & F.col("is_valid")) \
        .groupBy("student_id", "_epoch").agg(F.min("seq").alias("_revived_at"))
    keyed = keyed.join(revivals, ["student_id", "_epoch"], "left")
    starts_live = (F.col("_epoch") < 0) & F.col("_initial_live_id").isNotNull()
    revived = F.coalesce(F.col("_revived_at") < F.col("seq"), F.lit(False))
    keyed = keyed.withColumn("_live_before", starts_live | revived)
    unkeyed = reqs.filter(F.col("student_id").isNull()).withColumns({
        "_epoch": F.lit(None).cast("long"), "_revived_at": F.lit(None).cast("long"),
        "_live_before": F.lit(False)})
    judged = keyed.unionByName(unkeyed)

    op = F.col("op")
    outcome = (
        F.when((op == "create") & ~F.col("is_valid"), F.lit("failed"))
        .when((op == "create") & F.col("_live_before"), F.lit("duplicate"))
        .when(op == "create", F.lit("created"))
        .when((op == "delete") & F.col("_live_before"), F.lit("deleted"))
        .when(op == "delete", F.lit("missing"))
        .when(~F.col("_live_before"), F.lit("rejected_no_live_score"))
        .when(~F.col("_in_range"), F.lit("rejected_out_of_range"))
        .when(~F.col("_has_fields"), F.lit("unchanged"))
        .otherwise(F.lit("patched")))
    # The judged batch feeds the inserts, the patches, the deletes and the
    # outcomes; keep it rather than judge the batch four times.
    judged = judged.withColumn("outcome", outcome).persist()

    # Patches and deletes act on the row the epoch's create inserted, or on
    # the row that was live from the start.
    base = _next_id_base(records)
    acting = judged.filter(F.col("student_id").isNotNull()).withColumn(
        "_target_id",
        F.when((F.col("_epoch") < 0) & F.col("_initial_live_id").isNotNull(), F.col("_initial_live_id"))
        .otherwise(F.col("_revived_at") + F.lit(base)))

    inserted = judged.filter(F.col("outcome") == "created").select(
        "seq", "requested_at",
        (F.col("seq") + F.lit(base)).alias("id"), "student_id", "name", "age", "gender",
        *[F.col(f"_stored_{c}").alias(c) for c in SCORE_MARK_COLUMNS], "previous_gpa",
        F.col("_stored_lectures_attended").alias("lectures_attended"),
        F.col("_stored_labs_attended").alias("labs_attended"),
        F.col("requested_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(False).alias("is_deleted"))
    table = records.select(*SCORE_RECORD_COLUMNS).unionByName(inserted.select(*SCORE_RECORD_COLUMNS))

    patches = acting.filter(F.col("outcome") == "patched") \
        .select(F.col("_target_id").alias("id"), "seq", "requested_at", *SCORE_PATCH_FIELDS)
    folds = _fold_patches(patches, "id", SCORE_PATCH_FIELDS)
    deleted_ids = acting.filter(F.col("outcome") == "deleted") \
        .select(F.col("_target_id").alias("id")).distinct()
    table = _apply_folds(table, folds, SCORE_PATCH_FIELDS, deleted_ids)
    table = service_scores(table).select(*SCORE_RECORD_COLUMNS, *SERVICE_COLUMNS)

    outcomes = judged.select("seq", "op", "student_id", "outcome", "errors")
    return ScoreChanges(table, outcomes, inserted, (judged,))


def insert_scores(records: DataFrame, requests: DataFrame) -> ScoreChanges:
    """Only the create requests: created, duplicate or failed, first wins."""
    return apply_score_changes(records, requests.filter(F.col("op") == "create"))


def patch_scores(records: DataFrame, requests: DataFrame) -> ScoreChanges:
    """Only the patch requests, against the live rows as given."""
    return apply_score_changes(records, requests.filter(F.col("op") == "patch"))


def delete_scores(records: DataFrame, requests: DataFrame) -> ScoreChanges:
    """Only the delete requests: each marks the student's live row deleted."""
    return apply_score_changes(records, requests.filter(F.col("op") == "delete"))


# --------------------------------------------------------------------- roster

@dataclass
class RosterChanges:
    """Result of a roster batch: the next roster and one outcome per request."""

    table: DataFrame
    outcomes: DataFrame

    def release(self) -> None:
        """Nothing is held in memory: the decisions are written to the shared folder."""


_NEG_INF = -(1 << 62)
_POS_INF = 1 << 62


def _roster_round(reqs: DataFrame, holders: DataFrame, applied: DataFrame) -> DataFrame:
    """Decide every request given the applied flags of the previous round.

    ``holders`` are the (student_id, email) pairs of the initial roster
    whose e-mail some request claims.
    """
    flags = reqs.join(applied, "seq")
    creates = flags.filter((F.col("op") == "create") & F.col("_applied"))
    deletes = flags.filter((F.col("op") == "delete") & F.col("_applied"))
    firsts = creates.groupBy("student_id").agg(F.min("seq").alias("_create_seq")).join(
        deletes.groupBy("student_id").agg(F.min("seq").alias("_delete_seq")), "student_id", "full")
    state = flags.join(firsts, "student_id", "left")
    state = state.withColumns({
        "_present": F.col("_present0") | F.coalesce(F.col("_create_seq") < F.col("seq"), F.lit(False)),
        "_deleted": F.col("_deleted0") | F.coalesce(F.col("_delete_seq") < F.col("seq"), F.lit(False)),
    })

    # Who holds which e-mail when: initial e-mails hold from the start; an
    # applied create or patch with an e-mail holds from its seq.  Each holds
    # until the next applied e-mail change of the same student.  Only
    # requests and the initial holders of requested e-mails take part, so a
    # round costs work in proportion to the batch, not to the roster.
    changes = flags.filter(F.col("_applied") & F.col("email").isNotNull()
                           & F.col("op").isin("create", "patch")) \
        .select("student_id", "email", F.col("seq").alias("_from"))
    change_spans = next_after(changes, ["student_id"], "_from", F.col("_from"), "_until")
    first_change = changes.groupBy("student_id").agg(F.min("_from").alias("_until"))
    initial_spans = holders.join(first_change, "student_id", "left") \
        .withColumn("_from", F.lit(_NEG_INF).cast("long"))
    spans = change_spans.unionByName(initial_spans.select(*change_spans.columns)) \
        .withColumn("_until", F.coalesce("_until", F.lit(_POS_INF).cast("long")))
    # A claim fails if more spans of its e-mail are open at its seq than the
    # claimant's own.  Running sums over span ends count them, so the work stays
    # in proportion to the requests even if all of them claim one address.
    ends = spans.select("email", "student_id", F.col("_from").alias("_at"), F.lit(1).alias("_open")).unionByName(
        spans.filter(F.col("_until") < _POS_INF)
        .select("email", "student_id", F.col("_until").alias("_at"), F.lit(-1).alias("_open")))
    claims = state.filter(F.col("email").isNotNull() & F.col("op").isin("create", "patch")) \
        .select("email", "student_id", F.col("seq").alias("_at"), F.lit(0).alias("_open"), "seq")
    marks = claims.unionByName(ends, allowMissingColumns=True)
    marks = sum_before(marks, ["email"], "_at", "_open", "_all_open")
    marks = sum_before(marks, ["email", "student_id"], "_at", "_open", "_own_open")
    held = marks.filter(F.col("seq").isNotNull() & (F.col("_all_open") > F.col("_own_open"))) \
        .select("seq", F.lit(True).alias("_held"))
    state = state.join(held, "seq", "left").withColumn("_held", F.coalesce("_held", F.lit(False)))

    op = F.col("op")
    outcome = (
        F.when((op == "create") & F.col("_failed"), F.lit("failed"))
        .when((op == "create") & F.col("_present"), F.lit("duplicate_id"))
        .when((op == "create") & F.col("_held"), F.lit("duplicate_email"))
        .when(op == "create", F.lit("created"))
        .when((op == "delete") & F.col("_present") & ~F.col("_deleted"), F.lit("deleted"))
        .when(op == "delete", F.lit("missing"))
        .when(~F.col("_present") | F.col("_deleted"), F.lit("rejected_not_found"))
        .when(~F.col("_has_fields"), F.lit("unchanged"))
        .when(F.col("_held"), F.lit("rejected_email_taken"))
        .otherwise(F.lit("patched")))
    return state.select("seq", outcome.alias("outcome"))


_APPLIED = ["created", "deleted", "patched"]


def _decide_in_rounds(reqs: DataFrame, holders: DataFrame) -> DataFrame:
    """Decide all requests at once, again and again until no decision changes."""
    # Start from the optimistic guess that every plausible request applies.
    applied = reqs.select("seq", (
        F.when(F.col("op") == "create", ~F.col("_failed") & ~F.col("_present0"))
        .when(F.col("op") == "patch", F.col("_has_fields"))
        .otherwise(F.lit(True))).alias("_applied"))
    # A decision depends on earlier requests only, so every round settles at
    # least the earliest open one and the rounds end.
    while True:
        decided = materialize(_roster_round(reqs, holders, applied), "roster_decisions")
        nxt = decided.select("seq", F.col("outcome").isin(*_APPLIED).alias("_applied"))
        changed = nxt.join(applied.withColumnRenamed("_applied", "_before"), "seq") \
            .filter(F.col("_applied") != F.col("_before")).limit(1).count()
        applied = nxt
        if changed == 0:
            return decided


def _decide_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide requests one at a time; rows with op 'holds' come first and name who has which e-mail."""
    state: dict[int, tuple[bool, bool]] = {}  # student -> (present, deleted)
    email_of: dict[int, str] = {}
    holders: defaultdict[str, set[int]] = defaultdict(set)

    def hold(student: int, email: str | None) -> None:
        if email is not None:
            holders[email_of.get(student)].discard(student)
            holders[email].add(student)
            email_of[student] = email

    def decide(r: dict) -> str:
        student, email = r["student_id"], r["email"]
        present, deleted = state.get(student, (r["_present0"], r["_deleted0"]))
        taken = email is not None and len(holders[email]) > (student in holders[email])
        if r["op"] == "create":
            if r["_failed"] or present or taken:
                return "failed" if r["_failed"] else "duplicate_id" if present else "duplicate_email"
            state[student] = (True, deleted)
            hold(student, email)
            return "created"
        if not present or deleted:
            return "missing" if r["op"] == "delete" else "rejected_not_found"
        if r["op"] == "delete":
            state[student] = (True, True)
            return "deleted"
        if not r["_has_fields"] or taken:
            return "rejected_email_taken" if r["_has_fields"] else "unchanged"
        hold(student, email)
        return "patched"

    for batch in batches:
        seqs, outcomes = [], []
        for row in batch.to_pylist():
            if row["op"] == "holds":
                hold(row["student_id"], row["email"])
            else:
                seqs.append(row["seq"])
                outcomes.append(decide(row))
        yield pa.RecordBatch.from_arrays([pa.array(seqs, pa.int64()), pa.array(outcomes, pa.string())], ["seq", "outcome"])


def _linked_students(pairs: DataFrame) -> DataFrame:
    """(student_id, _group) for students that share an e-mail with others, directly or through others.

    ``pairs`` are distinct (student_id, email).  A group is named by its
    smallest student.  In each round every group joins the smallest-named one
    that it shares an e-mail with, and that one's own choice in turn, so long
    chains take few rounds.
    """
    shared = pairs.groupBy("email").agg(F.min("student_id").alias("_low"), F.max("student_id").alias("_high")) \
        .filter("_low < _high").select("email")
    pairs = materialize(pairs.join(shared, "email", "left_semi"), "shared_emails")
    names = pairs.select("student_id", F.col("student_id").alias("_group")).distinct()
    total = None
    while True:
        # Names only ever get smaller, so an equal sum means that none changed.
        last, total = total, names.agg(F.sum(F.col("_group").cast("decimal(38,0)"))).first()[0]
        if total == last:
            return names
        named = pairs.join(names, "student_id")
        least = named.groupBy("email").agg(F.min("_group").alias("_least"))
        joined = named.join(least, "email").groupBy("_group").agg(F.min("_least").alias("_next"))
        further = joined.select(F.col("_group").alias("_next"), F.col("_next").alias("_further"))
        names = materialize(names.join(joined.join(further, "_next"), "_group")
                            .select("student_id", F.col("_further").alias("_group")), "student_groups")


def _decide_roster_requests(reqs: DataFrame, holders: DataFrame, group_rows: int) -> DataFrame:
    """(seq, outcome) of every request, as if they were applied in ``seq`` order."""
    claims = reqs.filter(F.col("email").isNotNull() & F.col("op").isin("create", "patch"))
    groups = _linked_students(claims.select("student_id", "email").union(holders).distinct())
    rows = reqs.select("seq", "op", "student_id", "email", "_present0", "_deleted0", "_failed", "_has_fields") \
        .unionByName(holders.select(F.lit(_NEG_INF).cast("long").alias("seq"), F.lit("holds").alias("op"),
                                    "student_id", "email"), allowMissingColumns=True) \
        .join(groups, "student_id", "left").withColumn("_group", F.coalesce("_group", "student_id"))
    large = materialize(rows.groupBy("_group").count().filter(F.col("count") > group_rows).select("_group"),
                        "large_student_groups")
    decided = rows.join(large, "_group", "left_anti").repartition("_group").sortWithinPartitions("seq") \
        .mapInArrow(_decide_in_order, "seq long, outcome string")
    if not large.isEmpty():
        rest = rows.filter(F.col("op") != "holds").join(large, "_group", "left_semi")
        decided = decided.unionByName(_decide_in_rounds(materialize(rest, "large_group_requests"), holders))
    return materialize(decided, "roster_outcomes")


def apply_roster_changes(students: DataFrame, requests: DataFrame, group_rows: int = 100_000) -> RosterChanges:
    """Apply roster create, patch and delete requests in ``seq`` order.

    create: rejected for a NULL id or blank name, an id already present
    (deleted rows too), or a non-NULL e-mail another row holds (exact,
    case-sensitive); else inserted with role 'student' and status 'active'
    unless given.  patch: on a present, not deleted row; non-NULL fields
    replace stored ones, ``updated_at`` takes the request time; rejected
    whole if its e-mail is held by another row.  delete: marks a present,
    not deleted row deleted.

    Students linked by shared e-mails with more than ``group_rows`` requests
    and held e-mails together are spread over tasks and decided in rounds.
    """
    initial = students.select(*STUDENT_COLUMNS)
    has_fields = F.lit(False)
    for f in STUDENT_PATCH_FIELDS:
        has_fields = has_fields | F.col(f).isNotNull()
    reqs = requests.filter(F.col("op").isin("create", "patch", "delete") & F.col("student_id").isNotNull())
    known = initial.select("student_id", F.lit(True).alias("_present0"),
                           F.coalesce(F.col("is_deleted"), F.lit(False)).alias("_deleted0"))
    reqs = reqs.join(known, "student_id", "left").withColumns({
        "_present0": F.coalesce("_present0", F.lit(False)),
        "_deleted0": F.coalesce("_deleted0", F.lit(False)),
        "_failed": blank_after_trim(F.col("name")),
        "_has_fields": has_fields,
    })
    reqs = materialize(reqs, "roster_requests")
    claimed = reqs.filter(F.col("email").isNotNull() & F.col("op").isin("create", "patch")) \
        .select("email").distinct()
    holders = materialize(initial.filter(F.col("email").isNotNull())
                          .join(claimed, "email", "left_semi").select("student_id", "email"),
                          "roster_email_holders")

    decided = _decide_roster_requests(reqs, holders, group_rows)
    judged = reqs.join(decided, "seq")
    base = _next_id_base(initial)
    inserted = judged.filter(F.col("outcome") == "created").select(
        "seq", "requested_at",
        (F.col("seq") + F.lit(base)).alias("id"), "student_id", "name", "age", "gender", "email",
        "previous_gpa", F.lit(DEFAULT_ROLE).alias("role"),
        F.coalesce(F.col("status"), F.lit(DEFAULT_STATUS)).alias("status"),
        F.col("requested_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(False).alias("is_deleted"))
    table = initial.unionByName(inserted.select(*STUDENT_COLUMNS))
    ids = table.select("id", "student_id")
    patches = judged.filter(F.col("outcome") == "patched") \
        .select("student_id", "seq", "requested_at", *STUDENT_PATCH_FIELDS)
    folds = _fold_patches(patches, "student_id", STUDENT_PATCH_FIELDS).join(ids, "student_id") \
        .drop("student_id")
    deleted_ids = judged.filter(F.col("outcome") == "deleted").select("student_id").distinct() \
        .join(ids, "student_id").select("id")
    table = _apply_folds(table, folds, STUDENT_PATCH_FIELDS, deleted_ids)

    skipped = requests.filter(F.col("op").isin("create", "patch", "delete")
                              & F.col("student_id").isNull()) \
        .select("seq", "op", "student_id",
                F.when(F.col("op") == "create", F.lit("failed"))
                .when(F.col("op") == "delete", F.lit("missing"))
                .otherwise(F.lit("rejected_not_found")).alias("outcome"))
    outcomes = judged.select("seq", "op", "student_id", "outcome").unionByName(skipped)
    return RosterChanges(table, outcomes)


def register_students(students: DataFrame, requests: DataFrame) -> RosterChanges:
    return apply_roster_changes(students, requests.filter(F.col("op") == "create"))


def patch_students(students: DataFrame, requests: DataFrame) -> RosterChanges:
    return apply_roster_changes(students, requests.filter(F.col("op") == "patch"))


def delete_students(students: DataFrame, requests: DataFrame) -> RosterChanges:
    return apply_roster_changes(students, requests.filter(F.col("op") == "delete"))


# ----------------------------------------------------------------- summaries

LOAD_OUTCOMES = ["created", "duplicate", "failed"]


def load_outcomes(score_outcomes: DataFrame, student_outcomes: DataFrame) -> DataFrame:
    """Created, duplicate and failed counts per target; all six rows present."""
    spark = score_outcomes.sparkSession
    scores = score_outcomes.select(F.lit("scores").alias("target"), "outcome")
    students = student_outcomes.select(
        F.lit("students").alias("target"),
        F.when(F.col("outcome").startswith("duplicate"), F.lit("duplicate"))
        .otherwise(F.col("outcome")).alias("outcome"))
    counts = scores.unionByName(students).groupBy("target", "outcome") \
        .agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame(
        [(t, o) for t in ("students", "scores") for o in LOAD_OUTCOMES], "target string, outcome string")
    return grid.join(counts, ["target", "outcome"], "left") \
        .select("target", "outcome", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def derive_roster(marks: DataFrame, domain: str = "uni.example.edu") -> DataFrame:
    """One roster entry per student from their earliest raw mark row."""
    first = marks.filter(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.min(F.struct("seq", F.struct("name", "age", "gender", "previous_gpa").alias("_r")))
        .alias("_first"))

    def tidy(c: Column) -> Column:
        text = strip_whitespace(c)
        return F.when(text != F.lit(""), text)

    return first.select(
        "student_id",
        tidy(F.col("_first._r.name")).alias("name"),
        F.col("_first._r.age").alias("age"),
        tidy(F.col("_first._r.gender")).alias("gender"),
        F.col("_first._r.previous_gpa").alias("previous_gpa"),
        F.format_string("s%d@%s", F.col("student_id"), F.lit(domain)).alias("email"),
        F.lit(DEFAULT_ROLE).alias("role"),
        F.lit(DEFAULT_STATUS).alias("status"))


def lookup_live_scores(records: DataFrame, keys: DataFrame) -> DataFrame:
    """For each distinct non-NULL student_id in ``keys``: found and the live row id."""
    wanted = keys.filter(F.col("student_id").isNotNull()).select("student_id").distinct()
    live = records.filter(is_live(F.col("is_deleted"))) \
        .groupBy("student_id").agg(F.max("id").alias("score_id"))
    return wanted.join(live, "student_id", "left").select(
        "student_id", F.col("score_id").isNotNull().alias("found"), "score_id")


def lookup_live_students(students: DataFrame, keys: DataFrame) -> DataFrame:
    """For each distinct non-NULL student_id in ``keys``: found, and the live roster row as stored.

    A row whose ``is_deleted`` is true or NULL does not count as live.
    """
    wanted = keys.filter(F.col("student_id").isNotNull()).select("student_id").distinct()
    live = students.filter(F.col("is_deleted") == F.lit(False)).withColumn("found", F.lit(True))
    stored = ["id", "name", "age", "gender", "email", "previous_gpa", "role", "status", "created_at", "updated_at"]
    return wanted.join(live, "student_id", "left").select(
        "student_id", F.coalesce("found", F.lit(False)).alias("found"), *stored)


# --------------------------------------------------------------- export seed

@dataclass
class ExportSeed:
    """Result of seeding from CSV exports."""

    students: DataFrame
    scores: DataFrame
    created_scores: DataFrame  # inserted score rows with service columns
    counts: DataFrame  # (target, outcome, rows), all six rows


def seed_from_exports(students: DataFrame, records: DataFrame, raw: DataFrame, seeded: DataFrame,
                      domain: str, clock: Column | None = None) -> ExportSeed:
    """Register students and insert scores from exported lines, first line wins.

    ``raw`` holds each line's cell text bound by header name and ``seeded``
    the leniently parsed values, both keyed by (file_name, line_no); lines
    apply in that order.  A line whose student_id cell is not an integer
    fails both targets.  Students get a stripped name, NULL for empty age,
    gender or GPA, an e-mail built from the id and the role 'student'.
    Scores get the lenient marks (0 when bad or missing) and are judged by
    the entry rules.  E-mails are built from ids, so only an existing row
    of another id can hold a seeded student's e-mail.
    """
    clock = clock if clock is not None else F.current_timestamp()
    order = F.struct("file_name", "line_no")
    lines = raw.select("file_name", "line_no",
                       F.col("student_id").alias("_id_text"), F.col("name").alias("_name_text"),
                       F.col("age").alias("_age_text"), F.col("gender").alias("_gender_text"),
                       F.col("previous_gpa").alias("_gpa_text")) \
        .join(seeded, ["file_name", "line_no"])
    id_ok = F.coalesce(F.col("_id_text").rlike(r"^\s*[+-]?[0-9]+\s*$"), F.lit(False))
    lines = lines.withColumns({"_id_ok": id_ok, "_order": order})

    # Students.
    def blank_to_null(c: Column) -> Column:
        text = strip_whitespace(c)
        return F.when(text != "", text)

    roster_lines = lines.withColumns({
        "_s_name": strip_whitespace(F.coalesce(F.col("_name_text"), F.lit(""))),
        "_s_gender": blank_to_null(F.col("_gender_text")),
        "_s_age": F.when(F.col("_age_text").rlike(r"^\s*[+-]?[0-9]+\s*$"),
                         F.trim(F.col("_age_text")).try_cast("int")),
        "_s_gpa": F.when(F.col("_gpa_text").rlike(r"^\s*\S+\s*$"),
                         F.trim(F.col("_gpa_text")).try_cast("double")),
        "_s_email": F.format_string("s%d@%s", F.col("student_id"), F.lit(domain)),
    })
    roster_lines = roster_lines.withColumn(
        "_failed", ~F.col("_id_ok") | blank_after_trim(F.col("_s_name")))
    existing_ids = students.select("student_id", F.lit(True).alias("_known"))
    held = students.filter(F.col("email").isNotNull()) \
        .select(F.col("email").alias("_s_email"), F.lit(True).alias("_held")).distinct()
    judged = roster_lines.join(existing_ids, "student_id", "left").join(held, "_s_email", "left")
    open_lines = judged.filter(~F.col("_failed") & F.col("_known").isNull() & F.col("_held").isNull())
    firsts = open_lines.groupBy("student_id").agg(F.min("_order").alias("_order"))
    created_students = open_lines.join(firsts, ["student_id", "_order"], "left_semi")
    student_counts = judged.join(firsts.withColumn("_created", F.lit(True)),
                                 ["student_id", "_order"], "left").select(
        F.when(F.col("_failed"), F.lit("failed"))
        .when(F.col("_created"), F.lit("created")).otherwise(F.lit("duplicate")).alias("outcome"))
    base_student = _next_id_base(students)
    new_students = created_students.select(
        (F.lit(base_student + 1) + F.monotonically_increasing_id()).alias("id"), "student_id",
        F.col("_s_name").alias("name"), F.col("_s_age").alias("age"),
        F.col("_s_gender").alias("gender"), F.col("_s_email").alias("email"),
        F.col("_s_gpa").alias("previous_gpa"), F.lit(DEFAULT_ROLE).alias("role"),
        F.lit(DEFAULT_STATUS).alias("status"), clock.alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"), F.lit(False).alias("is_deleted"))
    next_students = students.select(*STUDENT_COLUMNS).unionByName(new_students)

    # Scores.
    marks = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in SCORE_MARK_COLUMNS + ["previous_gpa"]}
    marks.update({c: F.coalesce(F.col(c), F.lit(0)) for c in ["lectures_attended", "labs_attended"]})
    score_lines = lines.withColumns(marks).withColumns(
        {"name": F.lit(None).cast("string"), "gender": F.lit(None).cast("string")})
    score_lines = score_lines.withColumn("errors", error_list(score_entry_rules())) \
        .withColumn("_valid", F.col("_id_ok") & (F.size("errors") == 0))
    live = records.filter(is_live(F.col("is_deleted"))).select("student_id").distinct() \
        .withColumn("_live", F.lit(True))
    scored = score_lines.join(live, "student_id", "left")
    open_scores = scored.filter(F.col("_valid") & F.col("_live").isNull())
    first_scores = open_scores.groupBy("student_id").agg(F.min("_order").alias("_order"))
    score_counts = scored.join(first_scores.withColumn("_created", F.lit(True)),
                               ["student_id", "_order"], "left").select(
        F.when(~F.col("_valid"), F.lit("failed"))
        .when(F.col("_created"), F.lit("created")).otherwise(F.lit("duplicate")).alias("outcome"))
    base_score = _next_id_base(records)
    inserted = open_scores.join(first_scores, ["student_id", "_order"], "left_semi").select(
        (F.lit(base_score + 1) + F.monotonically_increasing_id()).alias("id"), "student_id",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("age"),
        F.lit(None).cast("string").alias("gender"),
        *[stored_mark(c).alias(c) for c in SCORE_MARK_COLUMNS], "previous_gpa",
        F.col("lectures_attended").cast("int").alias("lectures_attended"),
        F.col("labs_attended").cast("int").alias("labs_attended"),
        clock.alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(False).alias("is_deleted"))
    # Ids are dealt once: the score table and the messages about new scores must agree on them.
    inserted = materialize(inserted, "seeded_scores")
    next_scores = records.select(*SCORE_RECORD_COLUMNS).unionByName(inserted)
    created_scores = service_scores(inserted).withColumns(
        {"seq": F.col("id"), "requested_at": F.col("created_at")})

    counts = load_outcomes(score_counts, student_counts)
    return ExportSeed(next_students, service_scores(next_scores), created_scores, counts)
