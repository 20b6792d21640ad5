"""Plain-Python, one-request-at-a-time application of change batches.

The set-based Spark operators must give exactly what applying the requests
one by one in seq order gives; these loops are that definition.
"""

from __future__ import annotations

MARK_RANGES = {"quiz1_marks": 10, "quiz2_marks": 10, "quiz3_marks": 10,
               "midterm_marks": 30, "final_marks": 50}
SCORE_PATCH_FIELDS = list(MARK_RANGES) + ["lectures_attended", "labs_attended"]
STUDENT_PATCH_FIELDS = ["name", "age", "gender", "email", "previous_gpa", "status"]


def entry_errors(r: dict) -> list[str]:
    errors = []
    if r["student_id"] is None:
        errors.append("missing student_id")
    for c, hi in MARK_RANGES.items():
        v = r[c]
        if v is None:
            errors.append(f"missing {c}")
        elif v != v or v < 0 or v > hi:
            errors.append(f"invalid {c}")
    if r.get("name") is not None and len(r["name"]) > 100:
        errors.append("invalid name")
    if r.get("gender") is not None and len(r["gender"]) > 10:
        errors.append("invalid gender")
    return errors


def service_columns(row: dict) -> dict:
    q = round((row["quiz1_marks"] + row["quiz2_marks"] + row["quiz3_marks"]) / 3 / 10 * 20, 2)
    m = round(row["midterm_marks"] / 30 * 30, 2)
    f = round(row["final_marks"] / 50 * 50, 2)
    total = round(q + m + f, 2)
    cuts = [(85, "A", 4.0, "Excellent"), (70, "B", 3.0, "Good"), (55, "C", 2.0, "Average"),
            (50, "D", 1.0, "Below Average")]
    grade, point, tier = "F", 0.0, "Fail"
    for cut, g, p, t in cuts:
        if total >= cut:
            grade, point, tier = g, p, t
            break
    lectures = row["lectures_attended"] or 0
    labs = row["labs_attended"] or 0
    return {"quiz_score": q, "midterm_score": m, "final_score": f, "total_score": total,
            "grade": grade, "grade_point": point, "pass_fail": "PASS" if total >= 50 else "FAIL",
            "is_pass": total >= 50, "performance_tier": tier,
            "attendance_rate": round((lectures + labs) / 18, 3)}


def apply_scores(records: list[dict], requests: list[dict]):
    """Return (rows by id, outcome by seq)."""
    rows = {r["id"]: dict(r) for r in records}
    base = max(rows) if rows else 0
    live = {r["student_id"]: r["id"] for r in rows.values() if r["is_deleted"] is False}
    outcomes = {}
    for req in sorted(requests, key=lambda r: r["seq"]):
        sid, op = req["student_id"], req["op"]
        if op == "create":
            if entry_errors(req):
                outcomes[req["seq"]] = "failed"
            elif sid in live:
                outcomes[req["seq"]] = "duplicate"
            else:
                new_id = base + req["seq"]
                row = {"id": new_id, "student_id": sid, "name": req["name"], "age": req["age"],
                       "gender": req["gender"], "previous_gpa": req["previous_gpa"],
                       "lectures_attended": req["lectures_attended"] or 0,
                       "labs_attended": req["labs_attended"] or 0,
                       "created_at": req["requested_at"], "updated_at": None, "is_deleted": False}
                for c in MARK_RANGES:
                    row[c] = round(req[c], 1)
                rows[new_id] = row
                live[sid] = new_id
                outcomes[req["seq"]] = "created"
        elif op == "delete":
            if sid is not None and sid in live:
                rows[live.pop(sid)]["is_deleted"] = True
                outcomes[req["seq"]] = "deleted"
            else:
                outcomes[req["seq"]] = "missing"
        elif op == "patch":
            if sid is None or sid not in live:
                outcomes[req["seq"]] = "rejected"
            elif any(req[c] is not None and not (0 <= req[c] <= hi) for c, hi in MARK_RANGES.items()):
                outcomes[req["seq"]] = "rejected"
            elif all(req[c] is None for c in SCORE_PATCH_FIELDS):
                outcomes[req["seq"]] = "unchanged"
            else:
                row = rows[live[sid]]
                for c in SCORE_PATCH_FIELDS:
                    if req[c] is not None:
                        row[c] = req[c]
                row["updated_at"] = req["requested_at"]
                outcomes[req["seq"]] = "patched"
    for row in rows.values():
        row.update(service_columns(row))
    return rows, outcomes


def apply_roster(students: list[dict], requests: list[dict]):
    """Return (rows by student_id, outcome by seq)."""
    rows = {r["student_id"]: dict(r) for r in students}
    base = max((r["id"] for r in students), default=0)
    holders: dict[str, set] = {}
    for r in rows.values():
        if r["email"] is not None:
            holders.setdefault(r["email"], set()).add(r["student_id"])
    outcomes = {}
    for req in sorted(requests, key=lambda r: r["seq"]):
        sid, op, seq = req["student_id"], req["op"], req["seq"]
        if op == "create":
            email = req["email"]
            if sid is None or req["name"] is None or req["name"].strip(" ") == "":
                outcomes[seq] = "failed"
            elif sid in rows:
                outcomes[seq] = "duplicate_id"
            elif email is not None and holders.get(email):
                outcomes[seq] = "duplicate_email"
            else:
                rows[sid] = {"id": base + seq, "student_id": sid, "name": req["name"],
                             "age": req["age"], "gender": req["gender"], "email": email,
                             "previous_gpa": req["previous_gpa"], "role": "student",
                             "status": req["status"] or "active", "created_at": req["requested_at"],
                             "updated_at": None, "is_deleted": False}
                if email is not None:
                    holders.setdefault(email, set()).add(sid)
                outcomes[seq] = "created"
        elif op == "delete":
            if sid in rows and not rows[sid]["is_deleted"]:
                rows[sid]["is_deleted"] = True
                outcomes[seq] = "deleted"
            else:
                outcomes[seq] = "missing"
        elif op == "patch":
            row = rows.get(sid)
            if row is None or row["is_deleted"]:
                outcomes[seq] = "rejected"
            elif all(req[c] is None for c in STUDENT_PATCH_FIELDS):
                outcomes[seq] = "unchanged"
            elif req["email"] is not None and holders.get(req["email"], set()) - {sid}:
                outcomes[seq] = "rejected"
            else:
                if req["email"] is not None and row["email"] is not None:
                    holders[row["email"]].discard(sid)
                for c in STUDENT_PATCH_FIELDS:
                    if req[c] is not None:
                        row[c] = req[c]
                if req["email"] is not None:
                    holders.setdefault(req["email"], set()).add(sid)
                row["updated_at"] = req["requested_at"]
                outcomes[seq] = "patched"
    return rows, outcomes
