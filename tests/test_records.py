"""Set-based change batches equal one-at-a-time application of the requests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from gradeworks.operators import records as rec
from tests import sequential

SCALES = ["sf0.001", "sf0.01", "odd"]


def _as_dicts(df):
    return [r.asDict() for r in df.collect()]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


def _outcome_kind(outcome: str) -> str:
    return "rejected" if outcome.startswith("rejected") else outcome


def _load(spark, base, name):
    return spark.read.parquet(f"{base}/{name}.parquet")


@pytest.mark.parametrize("scale", SCALES)
def test_score_changes_match_sequential(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    records, requests = _load(spark, base, "score_records"), _load(spark, base, "score_requests")
    result = rec.apply_score_changes(records, requests)
    want_rows, want_outcomes = sequential.apply_scores(_as_dicts(records), _as_dicts(requests))
    got_outcomes = {r["seq"]: _outcome_kind(r["outcome"]) for r in _as_dicts(result.outcomes)}
    assert got_outcomes == want_outcomes
    got_rows = {r["id"]: r for r in _as_dicts(result.table)}
    assert set(got_rows) == set(want_rows)
    for rid, want in want_rows.items():
        got = got_rows[rid]
        bad = {c: (got[c], want[c]) for c in want if not _close(got[c], want[c])}
        assert not bad, (rid, bad)


@pytest.mark.parametrize("scale", SCALES)
def test_roster_changes_match_sequential(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    students, requests = _load(spark, base, "students"), _load(spark, base, "student_requests")
    result = rec.apply_roster_changes(students, requests)
    want_rows, want_outcomes = sequential.apply_roster(_as_dicts(students), _as_dicts(requests))
    got_outcomes = {r["seq"]: _outcome_kind(r["outcome"]) for r in _as_dicts(result.outcomes)}
    assert got_outcomes == want_outcomes
    got_rows = {r["student_id"]: r for r in _as_dicts(result.table)}
    assert set(got_rows) == set(want_rows)
    for sid, want in want_rows.items():
        got = got_rows[sid]
        bad = {c: (got[c], want[c]) for c in want if not _close(got[c], want[c])}
        assert not bad, (sid, bad)


@pytest.mark.parametrize("op", ["create", "patch", "delete"])
def test_single_kind_batches_match_sequential(spark, sf001, op):
    records, requests = _load(spark, sf001, "score_records"), _load(spark, sf001, "score_requests")
    only = requests.filter(requests.op == op)
    result = rec.apply_score_changes(records, only)
    _, want = sequential.apply_scores(_as_dicts(records), _as_dicts(only))
    assert {r["seq"]: _outcome_kind(r["outcome"]) for r in _as_dicts(result.outcomes)} == want


T0 = dt.datetime(2025, 1, 1)


def _req(seq, op, sid, **kw):
    row = {"seq": seq, "requested_at": T0 + dt.timedelta(hours=seq), "op": op, "student_id": sid,
           "name": None, "age": None, "gender": None, "email": None, "previous_gpa": None,
           "status": None}
    row.update(kw)
    return row


STUDENT_REQUEST_DDL = ("seq bigint, requested_at timestamp, op string, student_id bigint, name string, "
                       "age int, gender string, email string, previous_gpa double, status string")
STUDENT_DDL = ("id bigint, student_id bigint, name string, age int, gender string, email string, "
               "previous_gpa double, role string, status string, created_at timestamp, "
               "updated_at timestamp, is_deleted boolean")


def test_email_chain_needs_several_rounds(spark):
    """A frees X, C takes X, B's claim on X then fails; a repeated id waits for its e-mail."""
    # Made-up roster rows and addresses for the test.
    students = [
        (1, 10, "Ann", 20, "F", "x@example.test", 3.0, "student", "active", T0, None, False),
        (2, 11, "Bob", 21, "M", "y@example.test", 2.0, "student", "active", T0, None, False),
    ]
    order = ["seq", "requested_at", "op", "student_id", "name", "age", "gender", "email",
             "previous_gpa", "status"]
    reqs = [
        _req(1, "create", 12, name="Cid", email="x@example.test"),   # X held by 10: duplicate_email
        _req(2, "patch", 10, email="z@example.test"),                # 10 moves to Z, frees X
        _req(3, "create", 12, name="Cid", email="x@example.test"),   # now created
        _req(4, "patch", 11, email="x@example.test"),                # X held by 12: rejected
        _req(5, "create", 12, name="Cid again"),                     # duplicate_id
        _req(6, "delete", 12),
        _req(7, "patch", 12, name="Late"),                           # deleted: rejected
        _req(8, "create", 13, name="   ", email="w@example.test"),   # blank name: failed
        _req(9, "patch", 11),                                        # all NULL: unchanged
        _req(10, "create", 14, name="Dee", email="y@example.test"),  # Y held by 11
        _req(11, "patch", 11, email="v@example.test"),               # frees Y
        _req(12, "create", 14, name="Dee", email="y@example.test"),  # created
    ]
    sdf = spark.createDataFrame(students, STUDENT_DDL)
    rdf = spark.createDataFrame([tuple(r[c] for c in order) for r in reqs], STUDENT_REQUEST_DDL)
    result = rec.apply_roster_changes(sdf, rdf)
    got = {r["seq"]: r["outcome"] for r in result.outcomes.collect()}
    assert got == {1: "duplicate_email", 2: "patched", 3: "created", 4: "rejected_email_taken",
                   5: "duplicate_id", 6: "deleted", 7: "rejected_not_found", 8: "failed",
                   9: "unchanged", 10: "duplicate_email", 11: "patched", 12: "created"}
    table = {r["student_id"]: r for r in result.table.collect()}
    assert table[10]["email"] == "z@example.test" and table[10]["updated_at"] == T0 + dt.timedelta(hours=2)
    assert table[12]["is_deleted"] is True and table[12]["name"] == "Cid"
    assert table[14]["role"] == "student" and table[14]["status"] == "active"
    assert table[11]["updated_at"] == T0 + dt.timedelta(hours=11)


ORDER = ["seq", "requested_at", "op", "student_id", "name", "age", "gender", "email", "previous_gpa", "status"]


def _apply_both(spark, students, reqs, **options):
    """Outcomes and (e-mail, deleted) by student, of the operator and of one-at-a-time application."""
    sdf = spark.createDataFrame(students, STUDENT_DDL)
    rdf = spark.createDataFrame([tuple(r[c] for c in ORDER) for r in reqs], STUDENT_REQUEST_DDL)
    result = rec.apply_roster_changes(sdf, rdf, **options)
    rows, outcomes = sequential.apply_roster(_as_dicts(sdf), reqs)
    got = ({r["seq"]: _outcome_kind(r["outcome"]) for r in result.outcomes.collect()},
           {r["student_id"]: (r["email"], r["is_deleted"]) for r in result.table.collect()})
    return got, (outcomes, {s: (r["email"], r["is_deleted"]) for s, r in rows.items()})


def _enrolled(ids):
    # Made-up roster rows and addresses for the test.
    return [(i, i, f"N{i}", 20, "F", f"a{i}@example.test", 3.0, "student", "active", T0, None, False) for i in ids]


@pytest.mark.parametrize("first", ["free@example.test", "a999@example.test"])
def test_long_chains_of_email_claims_take_few_rounds(spark, monkeypatch, first):
    """Each of 200 students claims the address that the one before gives up, if that one's own claim succeeds."""
    ids = random.Random(3).sample(range(900), 200)
    reqs = [_req(n + 1, "patch", i, email=f"a{ids[n - 1]}@example.test" if n else first) for n, i in enumerate(ids)]
    rounds = []
    write = rec.materialize
    monkeypatch.setattr(rec, "materialize", lambda df, name: rounds.append(name) or write(df, name))
    got, want = _apply_both(spark, _enrolled([*ids, 999]), reqs)
    assert got == want
    assert len(rounds) <= 20, rounds


@pytest.mark.parametrize("group_rows", [0, 12, 100_000])
def test_group_size_does_not_change_outcomes(spark, group_rows):
    pick = random.Random(8)
    reqs = [_req(n, pick.choice(["create", "patch", "patch", "delete"]), pick.randrange(30),
                 name=pick.choice(["Ann", " ", None]),
                 email=pick.choice([None, f"a{pick.randrange(40)}@example.test"])) for n in range(1, 61)]
    got, want = _apply_both(spark, _enrolled(range(12)), reqs, group_rows=group_rows)
    assert got == want


SCORE_REQUEST_DDL = ("seq bigint, requested_at timestamp, op string, student_id bigint, name string, "
                     "age int, gender string, quiz1_marks double, quiz2_marks double, quiz3_marks double, "
                     "midterm_marks double, final_marks double, previous_gpa double, "
                     "lectures_attended int, labs_attended int")
SCORE_DDL = ("id bigint, student_id bigint, name string, age int, gender string, quiz1_marks double, "
             "quiz2_marks double, quiz3_marks double, midterm_marks double, final_marks double, "
             "previous_gpa double, lectures_attended int, labs_attended int, created_at timestamp, "
             "updated_at timestamp, is_deleted boolean")


def test_score_recreate_after_delete_and_patch_rules(spark):
    records = [(1, 7, None, None, None, 5.0, 5.0, 5.0, 15.0, 25.0, 3.0, 5, 2, T0, None, False),
               (2, 8, None, None, None, 5.0, 5.0, 5.0, 15.0, 25.0, 3.0, 5, 2, T0, None, True)]

    def r(seq, op, sid, marks=(None,) * 5, att=(None, None)):
        return (seq, T0 + dt.timedelta(hours=seq), op, sid, None, None, None, *marks, None, *att)

    reqs = [
        r(1, "create", 7, (1.0, 2.0, 3.0, 4.0, 5.0)),        # live row: duplicate
        r(2, "create", 8, (1.25, 2.0, 3.0, 4.0, 5.0)),       # deleted only: created, 1.25 -> 1.2
        r(3, "create", 8, (1.0, 2.0, 3.0, 4.0, 5.0)),        # duplicate of seq 2
        r(4, "patch", 8, (None, None, None, 29.99, None)),   # unrounded patch on the new row
        r(5, "patch", 8, (11.0, None, None, None, None)),    # out of range: rejected
        r(6, "patch", 8),                                    # all NULL: unchanged
        r(7, "delete", 8),
        r(8, "create", 8, (9.0, 9.0, 9.0, 29.0, 49.0), (3, None)),  # re-created
        r(9, "create", 9, (None, 2.0, 3.0, 4.0, 5.0)),       # missing mark: failed
        r(10, "delete", 9),                                  # nothing live: missing
    ]
    result = rec.apply_score_changes(spark.createDataFrame(records, SCORE_DDL),
                                     spark.createDataFrame(reqs, SCORE_REQUEST_DDL))
    got = {x["seq"]: x["outcome"] for x in result.outcomes.collect()}
    assert got == {1: "duplicate", 2: "created", 3: "duplicate", 4: "patched",
                   5: "rejected_out_of_range", 6: "unchanged", 7: "deleted", 8: "created",
                   9: "failed", 10: "missing"}
    rows = {x["id"]: x for x in result.table.collect()}
    assert rows[2 + 2]["quiz1_marks"] == 1.2 and rows[4]["midterm_marks"] == 29.99
    assert rows[4]["is_deleted"] is True and rows[4]["updated_at"] == T0 + dt.timedelta(hours=4)
    assert rows[2 + 8]["is_deleted"] is False and rows[10]["lectures_attended"] == 3
    assert rows[10]["labs_attended"] == 0 and rows[10]["total_score"] == 96.0
