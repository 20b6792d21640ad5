"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a complete query over views named as the input tables.
The tests run these in DuckDB and compare them with the Spark jobs.  They
are written from the definitions of the results, independently of the
Spark code: means and rates use exact integer arithmetic, warehouse
rounding rounds the shortest decimal text of a double half away from zero,
service rounding rounds the binary value half to even (``printf``).
"""

from __future__ import annotations


def _r(expr: str, places: int) -> str:
    """Warehouse rounding of a double."""
    return f"round(({expr})::VARCHAR::DECIMAL(38,18), {places})::DOUBLE"


def _s(expr: str, places: int) -> str:
    """Service rounding of a double."""
    return f"printf('%.{places}f', ({expr}))::DOUBLE"


def _mean(expr: str, places: int, scale: int = 6) -> str:
    """Exact mean of a group's values, rounded half away from zero (aggregate)."""
    k = f"sum(round(({expr}) * {10 ** scale})::HUGEINT)"
    n = f"count({expr})"
    d = f"({n} * {10 ** (scale - places)})"
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE sign({k}) * ((2 * abs({k}) + {d}) // (2 * {d})) "
            f"/ {10 ** places} END)::DOUBLE")


def _pct(part: str, whole: str, places: int = 1) -> str:
    """part / whole * 100 rounded half away from zero, exactly (non-negative counts)."""
    unit = 10 ** places
    return (f"(CASE WHEN ({whole}) = 0 THEN NULL ELSE "
            f"(({part})::HUGEINT * {200 * unit} + ({whole})) // (2 * ({whole})) / {unit} END)::DOUBLE")


def _title(col: str) -> str:
    """Capitalise each space-separated word (rest lower case), then trim spaces."""
    return (f"trim(array_to_string(list_transform(string_split(lower({col}), ' '), "
            f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' '), ' ')")


def _text(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN 'NaN' ELSE {col}::VARCHAR END"


_RANGES = [("quiz1_marks", 0, 10), ("quiz2_marks", 0, 10), ("quiz3_marks", 0, 10),
           ("midterm_marks", 0, 30), ("final_marks", 0, 50), ("previous_gpa", 0, 4),
           ("lectures_attended", 0, None), ("labs_attended", 0, None)]


def _rule(col: str, lo: float, hi: float | None) -> str:
    bad = f"{col} IS NULL OR isnan({col}::DOUBLE) OR {col} < {lo}"
    if hi is not None:
        bad += f" OR {col} > {hi}"
    return f"CASE WHEN {bad} THEN 'invalid {col}' END"


ERRORS = ("list_filter([CASE WHEN student_id IS NULL THEN 'missing student_id' END, "
          "CASE WHEN name IS NULL OR trim(name, ' ') = '' THEN 'missing name' END, "
          + ", ".join(_rule(c, lo, hi) for c, lo, hi in _RANGES) + "], lambda x: x IS NOT NULL)")

_HASHED = ["student_id::VARCHAR", "name", "age::VARCHAR", "gender"] + [
    _text(c) for c in ["quiz1_marks", "quiz2_marks", "quiz3_marks", "midterm_marks",
                       "final_marks", "previous_gpa"]] + [
    "lectures_attended::VARCHAR", "labs_attended::VARCHAR", "semester"]
BUSINESS_KEY = "md5(concat_ws('|', student_id::VARCHAR, semester))"
RECORD_HASH = "md5(concat_ws('|', " + ", ".join(_HASHED) + "))"


def _clamp(col: str, lo: float, hi: float | None) -> str:
    expr = f"greatest(coalesce({col}, {lo}), {lo})"
    return f"least({expr}, {hi})" if hi is not None else expr


_GRADE_CUTS = "CASE WHEN {v} >= 8.5 THEN '{a}' WHEN {v} >= 7.0 THEN '{b}' " \
              "WHEN {v} >= 5.5 THEN '{c}' WHEN {v} >= 4.0 THEN '{d}' ELSE '{f}' END"


def _letter(v: str) -> str:
    return _GRADE_CUTS.format(v=v, a="A", b="B", c="C", d="D", f="F")


def _tier(v: str) -> str:
    return _GRADE_CUTS.format(v=v, a="Excellent", b="Good", c="Average", d="Below Average", f="Fail")


# Validation, history and current rows, shared by the warehouse queries.
HISTORY_CTES = f"""
annotated AS (SELECT *, {ERRORS} AS errors FROM mark_rows),
valid AS (SELECT * EXCLUDE (errors) FROM annotated WHERE len(errors) = 0),
hashed AS (SELECT *, {BUSINESS_KEY} AS business_key, {RECORD_HASH} AS record_hash FROM valid),
uploads AS (SELECT batch_id, min(seq) AS upload_order FROM hashed GROUP BY batch_id),
ordered AS (SELECT h.*, u.upload_order FROM hashed h JOIN uploads u USING (batch_id)),
first_upload AS (SELECT business_key, record_hash, min(upload_order) AS upload_order
                 FROM ordered GROUP BY ALL),
history AS (
  SELECT o.* EXCLUDE (upload_order), o.loaded_at AS bronze_loaded_at,
         (o.loaded_at AT TIME ZONE 'UTC')::DATE AS bronze_loaded_date, o.batch_id AS bronze_batch_id
  FROM ordered o JOIN first_upload f USING (business_key, record_hash, upload_order)),
latest AS (
  SELECT * FROM history
  QUALIFY row_number() OVER (PARTITION BY student_id, semester
                             ORDER BY bronze_loaded_at DESC, seq DESC, record_hash DESC) = 1)
"""


def _grading_ctes(source: str) -> str:
    """Clean and grade the rows of ``source`` under the warehouse policy (CTEs)."""
    clamps = ", ".join(f"{_clamp(c, lo, hi)} AS {c}" for c, lo, hi in _RANGES)
    return f"""
cleaned AS (
  SELECT * REPLACE ({_title('name')} AS name, {_title('gender')} AS gender, {clamps})
  FROM {source}),
parts AS (
  SELECT *, {_r('quiz1_marks + quiz2_marks + quiz3_marks', 2)} AS quiz_total_30,
         {_r('midterm_marks / 30 * 20', 2)} AS midterm_component_20,
         {_r('final_marks / 50 * 50', 2)} AS final_component_50,
         lectures_attended + labs_attended AS attendance_total
  FROM cleaned),
totals AS (SELECT *, {_r('quiz_total_30 + midterm_component_20 + final_component_50', 2)}
           AS total_score_100 FROM parts),
tens AS (SELECT *, {_r('total_score_100 / 10', 2)} AS grade_10 FROM totals),
gpas AS (SELECT *, {_r('grade_10 / 10 * 4', 2)} AS gpa_est_4 FROM tens),
graded AS (
  SELECT *, {_r('gpa_est_4 - previous_gpa', 2)} AS gpa_delta,
         {_r('attendance_total / 20', 3)} AS attendance_ratio,
         {_letter('grade_10')} AS letter_grade, {_tier('grade_10')} AS performance_tier
  FROM gpas),
silver AS (
  SELECT seq, batch_id, semester, student_id, name, age, gender, quiz1_marks, quiz2_marks,
         quiz3_marks, midterm_marks, final_marks, previous_gpa, lectures_attended, labs_attended,
         bronze_loaded_at, business_key, record_hash, quiz_total_30, midterm_component_20,
         final_component_50, total_score_100, grade_10, gpa_est_4, gpa_delta, attendance_total,
         attendance_ratio, letter_grade, performance_tier,
         CASE WHEN attendance_ratio >= 0.9 THEN 'Full' WHEN attendance_ratio >= 0.75 THEN 'Regular'
              WHEN attendance_ratio >= 0.5 THEN 'Irregular' ELSE 'Absent Risk' END
           AS attendance_category,
         gpa_delta > 0 AS is_improved
  FROM graded)
"""


SILVER = "WITH " + HISTORY_CTES + "," + _grading_ctes("latest")

VALIDATION_SUMMARY = f"""
WITH annotated AS (SELECT {ERRORS} AS errors FROM mark_rows),
c AS (SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE len(errors) = 0)::BIGINT AS valid
      FROM annotated)
SELECT total, valid, total - valid AS invalid,
       CASE WHEN total = 0 THEN 0.0 ELSE {_s('valid / total * 100', 2)} END AS pass_rate FROM c
"""

VALIDATION_ERROR_COUNTS = f"""
WITH annotated AS (SELECT semester, {ERRORS} AS errors FROM mark_rows)
SELECT semester, e AS error, count(*)::BIGINT AS rows
FROM annotated, unnest(errors) AS t(e) GROUP BY ALL
"""

FINGERPRINT_ROWS = f"SELECT seq, {BUSINESS_KEY} AS business_key, {RECORD_HASH} AS record_hash FROM mark_rows"

LATEST_PER_KEY = "WITH " + HISTORY_CTES + " SELECT student_id, semester, seq FROM latest"

DEDUP_STATS = "WITH " + HISTORY_CTES + """
SELECT (count(*) - count(DISTINCT (student_id, semester)))::BIGINT AS rows_removed,
       count(DISTINCT (student_id, semester))::BIGINT AS rows_kept FROM history"""

ROWS_PER_SEMESTER = "WITH " + HISTORY_CTES + \
    " SELECT semester, count(*)::BIGINT AS rows FROM history GROUP BY semester"

LOAD_HISTORY = "WITH " + HISTORY_CTES + """,
loads AS (SELECT bronze_batch_id, max(bronze_loaded_at) AS bronze_loaded_at,
                 count(*)::BIGINT AS rows_added FROM history GROUP BY bronze_batch_id)
SELECT (row_number() OVER (ORDER BY bronze_loaded_at DESC, bronze_batch_id DESC))::INT AS position,
       bronze_batch_id, bronze_loaded_at, rows_added
FROM loads ORDER BY bronze_loaded_at DESC, bronze_batch_id DESC LIMIT 5"""

GRADE_PREVIEW = f"""
WITH annotated AS (SELECT *, {ERRORS} AS errors FROM mark_rows),
p AS (SELECT {_r('quiz1_marks + quiz2_marks + quiz3_marks + midterm_marks / 30 * 20 + final_marks', 2)}
             / 10 AS preview FROM annotated WHERE len(errors) = 0)
SELECT {_letter('preview')} AS letter_grade, count(*)::BIGINT AS rows FROM p GROUP BY 1
"""

SILVER_GRADES = SILVER + " SELECT * FROM silver"

TIER_DISTRIBUTION = SILVER + \
    " SELECT performance_tier, count(*)::BIGINT AS rows FROM silver GROUP BY performance_tier"

GRADE_STATS = SILVER + f"""
SELECT min(grade_10) AS min_grade_10,
       (sum(round(grade_10 * 100)::HUGEINT)::DOUBLE / (100 * count(grade_10))) AS mean_grade_10,
       max(grade_10) AS max_grade_10, stddev_samp(grade_10) AS stddev_grade_10 FROM silver"""

_AGE_BAND = ("CASE WHEN age <= 19 THEN '≤19' WHEN age <= 21 THEN '20-21' "
             "WHEN age <= 23 THEN '22-23' ELSE '24+' END")


def _cohorts(source: str) -> str:
    return f"""
banded AS (SELECT *, {_AGE_BAND} AS age_band FROM {source}),
cohorts AS (
  SELECT semester, gender, age_band, count(*)::BIGINT AS student_count,
         {_mean('grade_10', 2, 2)} AS avg_grade_10, max(grade_10) AS max_grade_10,
         min(grade_10) AS min_grade_10,
         CASE WHEN count(*) > 1 THEN {_r('stddev_samp(grade_10)', 2)} END AS grade_10_stddev,
         {_mean('attendance_ratio', 2, 3)} AS avg_attendance_ratio,
         {_mean('gpa_delta', 2, 2)} AS avg_gpa_delta,
         {_pct("count(*) FILTER (WHERE letter_grade = 'A')", 'count(*)')} AS pct_grade_A,
         {_pct("count(*) FILTER (WHERE letter_grade = 'F')", 'count(*)')} AS pct_fail,
         {_pct('count(*) FILTER (WHERE is_improved)', 'count(*)')} AS pct_improved
  FROM banded GROUP BY semester, gender, age_band),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY semester ORDER BY avg_grade_10 DESC))::INT AS performance_rank
  FROM cohorts)
"""


COHORT_ANALYTICS = SILVER + "," + _cohorts("silver") + " SELECT * FROM ranked"

TOP_COHORTS = SILVER + "," + _cohorts("silver") + """
SELECT (row_number() OVER (ORDER BY avg_grade_10 DESC, semester, gender NULLS FIRST, age_band))::INT
         AS position, semester, gender, age_band, avg_grade_10, student_count, pct_fail
FROM ranked ORDER BY avg_grade_10 DESC, semester, gender NULLS FIRST, age_band LIMIT 10"""

COHORT_REPORT_FROM_RAW = f"""
WITH annotated AS (SELECT *, {ERRORS} AS errors FROM mark_rows),
valid AS (SELECT * EXCLUDE (errors), loaded_at AS bronze_loaded_at,
                 NULL::VARCHAR AS business_key, NULL::VARCHAR AS record_hash
          FROM annotated WHERE len(errors) = 0),
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (
             PARTITION BY student_id, semester ORDER BY loaded_at DESC, seq DESC) = 1),
""" + _grading_ctes("latest") + "," + _cohorts("silver") + " SELECT * FROM ranked"

ATTENDANCE_ANALYTICS = SILVER + f""",
binned AS (SELECT *, CASE WHEN attendance_ratio >= 0.9 THEN '90-100%' WHEN attendance_ratio >= 0.75
                          THEN '75-89%' WHEN attendance_ratio >= 0.5 THEN '50-74%' ELSE '<50%' END
                     AS attendance_bin FROM silver),
g AS (
  SELECT semester, attendance_bin, count(*)::BIGINT AS student_count,
         {_mean('grade_10', 2, 2)} AS avg_grade_10, {_mean('total_score_100', 2, 2)} AS avg_total_score,
         {_mean('quiz_total_30', 2, 2)} AS avg_quiz_total, {_mean('midterm_marks', 2)} AS avg_midterm,
         {_mean('final_marks', 2)} AS avg_final,
         {_pct("count(*) FILTER (WHERE letter_grade = 'A')", 'count(*)')} AS pass_A_rate,
         {_pct("count(*) FILTER (WHERE letter_grade = 'F')", 'count(*)')} AS fail_rate,
         {_r('covar_pop(attendance_ratio, grade_10) / nullif(stddev_pop(attendance_ratio) * stddev_pop(grade_10), 0)', 3)}
           AS attendance_grade_corr
  FROM binned GROUP BY semester, attendance_bin)
SELECT *, CASE WHEN fail_rate >= 30 THEN 'High Risk' WHEN fail_rate >= 15 THEN 'Medium Risk'
               ELSE 'Low Risk' END AS difficulty_label FROM g
"""

_SUMMARY = f""",
summary AS (
  SELECT student_id, name, gender, age, semester,
         {_mean('grade_10', 2, 2)} AS avg_grade_10, {_mean('total_score_100', 2, 2)} AS avg_total_score,
         {_mean('quiz_total_30', 2, 2)} AS avg_quiz_total, {_mean('midterm_marks', 2)} AS avg_midterm,
         {_mean('final_marks', 2)} AS avg_final, {_mean('attendance_ratio', 2, 3)} AS avg_attendance_ratio,
         {_mean('gpa_est_4', 2, 2)} AS avg_gpa_est_4, {_mean('gpa_delta', 2, 2)} AS avg_gpa_delta,
         arg_max(previous_gpa, seq) AS previous_gpa, arg_max(performance_tier, seq) AS performance_tier,
         arg_max(letter_grade, seq) AS overall_letter_grade,
         count(*) FILTER (WHERE is_improved)::BIGINT AS semesters_improved
  FROM silver GROUP BY student_id, name, gender, age, semester),
ranked AS (
  SELECT *, {_letter('avg_grade_10')} AS overall_grade,
         (rank() OVER (PARTITION BY semester ORDER BY avg_grade_10 DESC))::INT AS rank_in_semester
  FROM summary)
"""

STUDENT_SUMMARY = SILVER + _SUMMARY + " SELECT * FROM ranked"

GRADE_DASHBOARD = SILVER + _SUMMARY + f"""
SELECT overall_grade, count(*)::BIGINT AS students, {_mean('avg_grade_10', 2, 2)} AS mean_grade_10,
       {_mean('avg_attendance_ratio', 2, 2)} AS mean_attendance_ratio
FROM ranked GROUP BY overall_grade"""

ML_FEATURES = SILVER + """
SELECT student_id, semester, name, age, gender, quiz1_marks, quiz2_marks, quiz3_marks, midterm_marks,
       final_marks, quiz_total_30, midterm_component_20, final_component_50, total_score_100,
       grade_10, gpa_est_4, previous_gpa, gpa_delta, lectures_attended, labs_attended,
       attendance_total, attendance_ratio, letter_grade, performance_tier, is_improved,
       (grade_10 < 5.5)::INT AS label_at_risk
FROM silver"""

AT_RISK_SHARE = SILVER + f""",
c AS (SELECT count(*) FILTER (WHERE grade_10 < 5.5)::BIGINT AS at_risk, count(*)::BIGINT AS total
      FROM silver)
SELECT at_risk, total, CASE WHEN total > 0 THEN {_s('at_risk / total * 100', 1)} END AS pct_at_risk
FROM c"""

POLICY_GRADE_GAP = SILVER + f""",
svc AS (
  SELECT student_id, semester, total_score_100, letter_grade,
         {_s('(quiz1_marks + quiz2_marks + quiz3_marks) / 3 / 10 * 20', 2)} AS q,
         {_s('midterm_marks / 30 * 30', 2)} AS m, {_s('final_marks / 50 * 50', 2)} AS f,
         {_s('(lectures_attended + labs_attended) / 18', 3)} AS service_attendance_rate
  FROM silver),
tot AS (SELECT *, {_s('q + m + f', 2)} AS service_total FROM svc)
SELECT student_id, semester, total_score_100, letter_grade, service_total,
       CASE WHEN service_total >= 85 THEN 'A' WHEN service_total >= 70 THEN 'B'
            WHEN service_total >= 55 THEN 'C' WHEN service_total >= 50 THEN 'D' ELSE 'F' END
         AS service_grade,
       service_attendance_rate,
       letter_grade <> (CASE WHEN service_total >= 85 THEN 'A' WHEN service_total >= 70 THEN 'B'
            WHEN service_total >= 55 THEN 'C' WHEN service_total >= 50 THEN 'D' ELSE 'F' END)
         AS grades_differ
FROM tot"""

REGRADE_AUDIT = "WITH " + HISTORY_CTES + """,
multi AS (SELECT student_id, semester, count(DISTINCT record_hash)::BIGINT AS versions
          FROM history GROUP BY ALL HAVING count(DISTINCT record_hash) >= 2),
firsts AS (SELECT * FROM history QUALIFY row_number() OVER (
             PARTITION BY student_id, semester ORDER BY bronze_loaded_at, seq) = 1),
picked AS (SELECT 'first' AS which, * FROM firsts UNION ALL BY NAME SELECT 'latest' AS which, * FROM latest),
""" + _grading_ctes("picked").replace("  FROM graded)\n", "  FROM graded)\n").replace(
    "SELECT seq, batch_id,", "SELECT which, seq, batch_id,") + """
SELECT m.student_id, m.semester, m.versions, f.total_score_100 AS first_total,
       l.total_score_100 AS latest_total, f.letter_grade AS first_letter,
       l.letter_grade AS latest_letter, f.letter_grade <> l.letter_grade AS letter_changed
FROM multi m
JOIN silver f ON f.which = 'first' AND f.student_id = m.student_id AND f.semester = m.semester
JOIN silver l ON l.which = 'latest' AND l.student_id = m.student_id AND l.semester = m.semester"""


# ------------------------------------------------------------------ services

_SERVICE = f"""
s1 AS (
  SELECT *, {_s('(quiz1_marks + quiz2_marks + quiz3_marks) / 3 / 10 * 20', 2)} AS quiz_score,
         {_s('midterm_marks / 30 * 30', 2)} AS midterm_score, {_s('final_marks / 50 * 50', 2)} AS final_score,
         {_s('(coalesce(lectures_attended, 0) + coalesce(labs_attended, 0)) / 18', 3)} AS attendance_rate
  FROM score_records),
s2 AS (SELECT *, {_s('quiz_score + midterm_score + final_score', 2)} AS total_score FROM s1),
scored AS (
  SELECT *,
    CASE WHEN total_score >= 85 THEN 'A' WHEN total_score >= 70 THEN 'B'
         WHEN total_score >= 55 THEN 'C' WHEN total_score >= 50 THEN 'D' ELSE 'F' END AS grade,
    CASE WHEN total_score >= 85 THEN 4.0 WHEN total_score >= 70 THEN 3.0
         WHEN total_score >= 55 THEN 2.0 WHEN total_score >= 50 THEN 1.0 ELSE 0.0 END AS grade_point,
    CASE WHEN total_score >= 50 THEN 'PASS' ELSE 'FAIL' END AS pass_fail,
    total_score >= 50 AS is_pass,
    CASE WHEN total_score >= 85 THEN 'Excellent' WHEN total_score >= 70 THEN 'Good'
         WHEN total_score >= 55 THEN 'Average' WHEN total_score >= 50 THEN 'Below Average'
         ELSE 'Fail' END AS performance_tier
  FROM s2),
live AS (SELECT * FROM scored WHERE is_deleted = false)
"""

SERVICE_SCORES = "WITH " + _SERVICE + """
SELECT id, student_id, quiz_score, midterm_score, final_score, total_score, grade, grade_point,
       pass_fail, is_pass, performance_tier, attendance_rate FROM scored"""

SCORE_BANDS = "WITH " + _SERVICE + f""",
bands(ord, band) AS (VALUES (0, '90-100'), (1, '80-89'), (2, '70-79'), (3, '60-69'), (4, '50-59'),
                            (5, '40-49'), (6, '30-39'), (7, '0-29')),
t AS (SELECT CASE WHEN coalesce(total_score, 0) >= 90 THEN '90-100'
                  WHEN coalesce(total_score, 0) >= 80 THEN '80-89'
                  WHEN coalesce(total_score, 0) >= 70 THEN '70-79'
                  WHEN coalesce(total_score, 0) >= 60 THEN '60-69'
                  WHEN coalesce(total_score, 0) >= 50 THEN '50-59'
                  WHEN coalesce(total_score, 0) >= 40 THEN '40-49'
                  WHEN coalesce(total_score, 0) >= 30 THEN '30-39' ELSE '0-29' END AS band FROM live),
c AS (SELECT band, count(*) AS n FROM t GROUP BY band),
a AS (SELECT count(*) AS total FROM live)
SELECT b.band, coalesce(c.n, 0)::BIGINT AS count,
       CASE WHEN a.total = 0 THEN 0.0 ELSE {_s('coalesce(c.n, 0) / a.total * 100', 1)} END AS pct
FROM bands b LEFT JOIN c USING (band), a ORDER BY b.ord"""


def _svc_mean(expr: str) -> str:
    """Exact mean of service totals (two decimals), then half-even rounding of the double."""
    k = f"sum(round(({expr}) * 100)::HUGEINT)"
    return f"{_s(f'({k})::DOUBLE / 100 / count({expr})', 2)}"


GENDER_BREAKDOWN = "WITH " + _SERVICE + f""",
g AS (SELECT CASE WHEN gender IS NULL OR gender = '' THEN 'Unknown' ELSE gender END AS gender,
             count(*)::BIGINT AS count, {_svc_mean('total_score')} AS avg_score,
             count(*) FILTER (WHERE pass_fail = 'PASS')::BIGINT AS pass_count
      FROM live GROUP BY 1)
SELECT gender, count, coalesce(avg_score, 0.0) AS avg_score, pass_count, count - pass_count AS fail_count,
       {_s('pass_count / count * 100', 1)} AS pass_rate_pct FROM g"""

ATTENDANCE_IMPACT = "WITH " + _SERVICE + f""",
b AS (SELECT *, CASE WHEN coalesce(attendance_rate, 0) >= 0.9 THEN '90-100%'
                     WHEN coalesce(attendance_rate, 0) >= 0.75 THEN '75-89%'
                     WHEN coalesce(attendance_rate, 0) >= 0.5 THEN '50-74%' ELSE '<50%' END
                AS attendance_bucket FROM live)
SELECT attendance_bucket, count(*)::BIGINT AS student_count,
       coalesce({_svc_mean('total_score')}, 0.0) AS avg_total_score,
       {_s("count(*) FILTER (WHERE pass_fail = 'PASS') / count(*) * 100", 1)} AS pass_rate_pct
FROM b GROUP BY attendance_bucket"""

AT_RISK_STUDENTS = "WITH " + _SERVICE + """
SELECT id, student_id, name, coalesce(total_score, 0) AS total_score, pass_fail, grade,
       coalesce(attendance_rate, 0) AS attendance_rate,
       CASE WHEN coalesce(total_score, 0) < 40 THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level,
       CASE WHEN coalesce(total_score, 0) < 50 THEN 'Low score' ELSE 'Low attendance' END AS reason
FROM live WHERE coalesce(total_score, 0) < 50 OR coalesce(attendance_rate, 0) < 0.5"""

TOP_STUDENTS = "WITH " + _SERVICE + """
SELECT (row_number() OVER (ORDER BY coalesce(total_score, 0) DESC, student_id, id))::INT AS rank,
       student_id, name, total_score, grade, pass_fail
FROM live ORDER BY coalesce(total_score, 0) DESC, student_id, id LIMIT 10"""

LOOKUP_LIVE_SCORES = """
WITH keys AS (SELECT DISTINCT student_id FROM score_requests WHERE student_id IS NOT NULL),
live AS (SELECT student_id, max(id) AS id FROM score_records WHERE is_deleted = false GROUP BY 1)
SELECT k.student_id, l.id IS NOT NULL AS found, l.id AS score_id
FROM keys k LEFT JOIN live l USING (student_id)"""

PAGINATE_SCORES = """
WITH live AS (SELECT id, student_id FROM score_records WHERE is_deleted = false),
t AS (SELECT count(*)::BIGINT AS total_count FROM live)
SELECT id, student_id, total_count, (row_number() OVER (ORDER BY id))::INT AS page_position
FROM (SELECT * FROM live ORDER BY id LIMIT 20 OFFSET 0), t"""

DERIVE_ROSTER = """
WITH firsts AS (SELECT * FROM mark_rows WHERE student_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY seq) = 1),
t AS (SELECT student_id,
             regexp_replace(name, '^[\\s\\x{00A0}\\x{2000}-\\x{200A}\\x{3000}]+|[\\s\\x{00A0}\\x{2000}-\\x{200A}\\x{3000}]+$', '', 'g') AS n,
             age,
             regexp_replace(gender, '^[\\s\\x{00A0}\\x{2000}-\\x{200A}\\x{3000}]+|[\\s\\x{00A0}\\x{2000}-\\x{200A}\\x{3000}]+$', '', 'g') AS g,
             previous_gpa FROM firsts)
SELECT student_id, nullif(n, '') AS name, age, nullif(g, '') AS gender, previous_gpa,
       's' || student_id::VARCHAR || '@uni.example.edu' AS email, 'student' AS role, 'active' AS status
FROM t"""


# ------------------------------------------------------------- notifications

def _dtext(col: str) -> str:
    return f"{col}::VARCHAR"


SCORE_POSTED_NOTIFICATIONS = f"""
SELECT 'score_events' AS source, event_id AS source_id, 0 AS position, student_id AS recipient_id,
       student_email AS recipient_email,
       CASE WHEN student_email IS NOT NULL AND student_email <> '' THEN 'email' ELSE 'in_app' END AS channel,
       'score_posted' AS event_type,
       (CASE WHEN pass_fail = 'PASS' THEN '✅' ELSE '❌' END) || ' Result: ' || pass_fail || ' — '
         || {_dtext('total_score')} || '/100' AS title,
       'Student ' || student_id || ': total_score=' || {_dtext('total_score')} || ', grade=' || grade
         || ', result=' || pass_fail || '.' AS body,
       'sent' AS status, ts AS sent_at, false AS is_read
FROM score_events
WHERE total_score IS NOT NULL AND grade IS NOT NULL AND pass_fail IS NOT NULL"""

AT_RISK_ALERTS = f"""
WITH items AS (
  SELECT event_id, ts, generate_subscripts(students, 1) - 1 AS pos, unnest(students) AS s
  FROM risk_events)
SELECT 'risk_events' AS source, event_id AS source_id, pos AS position, s.student_id AS recipient_id,
       NULL::VARCHAR AS recipient_email, 'in_app' AS channel, 'at_risk_alert' AS event_type,
       '⚠️ At-Risk Alert — Student ' || s.student_id AS title,
       'Student ' || s.student_id || ' is ' || coalesce(s.risk_level, 'MEDIUM') || ' risk. Total score: '
         || coalesce({_dtext('s.total_score')}, '?') || '. Please contact for support.' AS body,
       'sent' AS status, ts AS sent_at, false AS is_read
FROM items WHERE s.student_id IS NOT NULL"""

CREATE_NOTIFICATIONS = """
SELECT request_id, coalesce(channel, 'in_app') AS channel,
       CASE WHEN coalesce(channel, 'in_app') NOT IN ('email', 'push', 'in_app') THEN 'bad channel'
            WHEN event_type IS NULL OR title IS NULL OR body IS NULL THEN 'missing field'
            WHEN list_count(recipient_ids) < len(recipient_ids) THEN 'bad recipient' END AS reason,
       reason IS NULL AS accepted
FROM message_requests"""

FAN_OUT_NOTIFICATIONS = """
WITH ok AS (
  SELECT *, coalesce(channel, 'in_app') AS ch FROM message_requests
  WHERE coalesce(channel, 'in_app') IN ('email', 'push', 'in_app')
    AND event_type IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
    AND list_count(recipient_ids) = len(recipient_ids)),
items AS (SELECT *, generate_subscripts(recipient_ids, 1) - 1 AS pos, unnest(recipient_ids) AS rid FROM ok)
SELECT 'message_requests' AS source, request_id AS source_id, pos AS position, rid AS recipient_id,
       NULL::VARCHAR AS recipient_email, ch AS channel, event_type, title, body, 'sent' AS status,
       ts AS sent_at, false AS is_read
FROM items"""

MARK_READ = """
SELECT r.seq, r.notification_id,
       CASE WHEN n.recipient_id = r.recipient_id THEN 'updated' ELSE 'not_found' END AS outcome
FROM read_requests r LEFT JOIN notifications n ON n.id = r.notification_id
WHERE r.notification_id IS NOT NULL"""

MARK_ALL_READ = """
WITH w AS (SELECT DISTINCT recipient_id FROM read_requests WHERE notification_id IS NULL),
c AS (SELECT recipient_id, count(*) AS n FROM notifications GROUP BY 1)
SELECT w.recipient_id, coalesce(c.n, 0)::BIGINT AS messages FROM w LEFT JOIN c USING (recipient_id)"""

READ_RECEIPTS_APPLY = """
SELECT n.* REPLACE (
  CASE WHEN EXISTS (SELECT 1 FROM read_requests r WHERE r.notification_id = n.id
                      AND r.recipient_id = n.recipient_id)
         OR EXISTS (SELECT 1 FROM read_requests r WHERE r.notification_id IS NULL
                      AND r.recipient_id = n.recipient_id)
       THEN true ELSE n.is_read END AS is_read)
FROM notifications n"""

NOTIFICATION_INBOX = """
SELECT recipient_id, id,
       row_number() OVER (PARTITION BY recipient_id ORDER BY created_at DESC NULLS LAST, id DESC)
         AS inbox_position,
       count(*) OVER (PARTITION BY recipient_id) AS inbox_total,
       count(*) FILTER (WHERE is_read = false) OVER (PARTITION BY recipient_id) AS unread_total
FROM notifications"""

RISK_ALERTS_FROM_SCORES = None  # depends on the run clock; compared in tests by columns

INSERT_SCORES = """
WITH c AS (SELECT * FROM score_requests WHERE op = 'create'),
j AS (
  SELECT *, student_id IS NOT NULL
         AND quiz1_marks BETWEEN 0 AND 10 AND quiz2_marks BETWEEN 0 AND 10
         AND quiz3_marks BETWEEN 0 AND 10 AND midterm_marks BETWEEN 0 AND 30
         AND final_marks BETWEEN 0 AND 50
         AND coalesce(length(name), 0) <= 100 AND coalesce(length(gender), 0) <= 10 AS ok
  FROM c),
live AS (SELECT DISTINCT student_id FROM score_records WHERE is_deleted = false),
firsts AS (SELECT student_id, min(seq) AS seq FROM j WHERE ok GROUP BY 1)
SELECT j.seq, j.student_id,
       CASE WHEN NOT coalesce(j.ok, false) THEN 'failed'
            WHEN j.student_id IN (SELECT student_id FROM live) THEN 'duplicate'
            WHEN j.seq = f.seq THEN 'created' ELSE 'duplicate' END AS outcome
FROM j LEFT JOIN firsts f USING (student_id)"""


VALIDATE_MARKS = f"SELECT seq, {ERRORS} AS errors, len({ERRORS}) = 0 AS is_valid FROM mark_rows"

_MARK_COLUMNS = ["seq", "batch_id", "source_file", "semester", "loaded_at", "student_id", "name", "age",
                 "gender", "quiz1_marks", "quiz2_marks", "quiz3_marks", "midterm_marks", "final_marks",
                 "previous_gpa", "lectures_attended", "labs_attended"]

NULL_PROFILE = f"""
WITH valid AS (SELECT * FROM mark_rows WHERE len({ERRORS}) = 0),
counts AS (SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _MARK_COLUMNS)}
           FROM valid)
SELECT column_name, null_count::BIGINT AS null_count
FROM (UNPIVOT counts ON {", ".join(_MARK_COLUMNS)} INTO NAME column_name VALUE null_count)
WHERE null_count > 0"""


def _entry_rule(col: str, hi: int) -> str:
    return (f"CASE WHEN {col} IS NULL THEN 'missing {col}' "
            f"WHEN isnan({col}) OR {col} < 0 OR {col} > {hi} THEN 'invalid {col}' END")


_ENTRY_ERRORS = ("list_filter([CASE WHEN student_id IS NULL THEN 'missing student_id' END, "
                 + ", ".join(_entry_rule(c, hi) for c, hi in [("quiz1_marks", 10), ("quiz2_marks", 10),
                                                             ("quiz3_marks", 10), ("midterm_marks", 30),
                                                             ("final_marks", 50)])
                 + ", CASE WHEN length(name) > 100 THEN 'invalid name' END"
                 + ", CASE WHEN length(gender) > 10 THEN 'invalid gender' END], lambda x: x IS NOT NULL)")

VALIDATE_SCORE_ENTRIES = f"""
SELECT seq, {_ENTRY_ERRORS} AS errors, len({_ENTRY_ERRORS}) = 0 AS is_valid,
       {_s('quiz1_marks', 1)} AS quiz1_marks, {_s('quiz2_marks', 1)} AS quiz2_marks,
       {_s('quiz3_marks', 1)} AS quiz3_marks, {_s('midterm_marks', 1)} AS midterm_marks,
       {_s('final_marks', 1)} AS final_marks, coalesce(lectures_attended, 0) AS lectures_attended,
       coalesce(labs_attended, 0) AS labs_attended
FROM score_requests WHERE op = 'create'"""

SOFT_DELETE_RECORDS = """
WITH sd AS (SELECT * FROM score_requests WHERE op = 'delete'),
live AS (SELECT DISTINCT student_id FROM score_records WHERE is_deleted = false),
first_sd AS (SELECT student_id, min(seq) AS seq FROM sd WHERE student_id IN (SELECT student_id FROM live)
             GROUP BY 1),
td AS (SELECT * FROM student_requests WHERE op = 'delete'),
present AS (SELECT student_id FROM students WHERE coalesce(is_deleted, false) = false),
first_td AS (SELECT student_id, min(seq) AS seq FROM td WHERE student_id IN (SELECT student_id FROM present)
             GROUP BY 1)
SELECT 'score_records' AS table_name, sd.seq, sd.student_id,
       CASE WHEN f.seq IS NOT NULL THEN 'deleted' ELSE 'missing' END AS outcome
FROM sd LEFT JOIN first_sd f ON f.seq = sd.seq
UNION ALL
SELECT 'students', td.seq, td.student_id, CASE WHEN f.seq IS NOT NULL THEN 'deleted' ELSE 'missing' END
FROM td LEFT JOIN first_td f ON f.seq = td.seq"""

SEARCH_STUDENTS = """
SELECT id, student_id, name, gender, email FROM students WHERE is_deleted = false"""

SEARCH_STUDENTS_MALE_AN = """
SELECT id, student_id, name, gender, email FROM students
WHERE is_deleted = false AND gender ILIKE '%male%' AND name ILIKE '%an%'"""

FILTER_SCORES = "WITH " + _SERVICE + """
SELECT id, student_id, name, gender, total_score, grade, pass_fail FROM live"""

CSV_HEADER_CHECK = r"""
WITH lines AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM mark_lines),
headers AS (SELECT file_name, string_split(regexp_replace(text, '^\x{FEFF}', ''), ',') AS header
            FROM lines WHERE line_no = 1),
counts AS (SELECT file_name, count(*) AS n FROM lines WHERE line_no > 1 AND text <> '' GROUP BY 1)
SELECT h.file_name, h.header, coalesce(c.n, 0)::BIGINT AS data_lines,
       h.header = ['student_id', 'name', 'age', 'gender', 'quiz1_marks', 'quiz2_marks', 'quiz3_marks',
                   'midterm_marks', 'final_marks', 'previous_gpa', 'lectures_attended',
                   'labs_attended'] AS header_ok
FROM headers h LEFT JOIN counts c USING (file_name)"""



UPLOAD_QUALITY = "WITH " + HISTORY_CTES + f""",
per_upload AS (
  SELECT batch_id, max(semester) AS semester, max(loaded_at) AS loaded_at,
         max(source_file) AS source_file, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE len(errors) = 0)::BIGINT AS valid_rows,
         (count(*) - count(DISTINCT seq))::BIGINT AS repeated_rows
  FROM annotated GROUP BY batch_id),
kept AS (SELECT batch_id, count(*) AS n FROM history GROUP BY batch_id)
SELECT p.batch_id, semester, loaded_at, source_file, rows, valid_rows, rows - valid_rows AS invalid_rows,
       {_pct('rows - valid_rows', 'rows')} AS invalid_pct, repeated_rows,
       coalesce(k.n, 0)::BIGINT AS new_versions, valid_rows - coalesce(k.n, 0) AS resent_rows
FROM per_upload p LEFT JOIN kept k USING (batch_id)"""


STUDENT_PROGRESS = SILVER + f"""
SELECT student_id, count(*)::BIGINT AS semesters, min(semester) AS first_semester,
       max(semester) AS last_semester, arg_min(grade_10, semester) AS first_grade_10,
       arg_max(grade_10, semester) AS last_grade_10,
       {_r('arg_max(grade_10, semester) - arg_min(grade_10, semester)', 2)} AS grade_change,
       max(grade_10) AS best_grade_10, {_mean('grade_10', 2, 2)} AS mean_grade_10,
       count(*) FILTER (WHERE is_improved)::BIGINT AS semesters_improved
FROM silver GROUP BY student_id"""


SEMESTER_COMPARISON = SILVER + f""",
per AS (SELECT semester, count(*)::BIGINT AS students, {_mean('grade_10', 2, 2)} AS mean_grade_10,
               {_pct("count(*) FILTER (WHERE letter_grade = 'F')", 'count(*)')} AS fail_pct
        FROM silver GROUP BY semester)
SELECT semester, students, mean_grade_10, fail_pct,
       lag(semester) OVER (ORDER BY semester) AS previous_semester,
       {_r('mean_grade_10 - lag(mean_grade_10) OVER (ORDER BY semester)', 2)} AS mean_grade_change,
       {_r('fail_pct - lag(fail_pct) OVER (ORDER BY semester)', 1)} AS fail_pct_change
FROM per"""


ASSESSMENT_ANALYSIS = SILVER + """,
marks AS (SELECT *, quiz1_marks::DECIMAL(28, 16) AS q1, quiz2_marks::DECIMAL(28, 16) AS q2,
                 quiz3_marks::DECIMAL(28, 16) AS q3, midterm_marks::DECIMAL(28, 16) AS m,
                 final_marks::DECIMAL(28, 16) AS f FROM silver),
long AS (SELECT semester, unnest([
           {'assessment': 'quiz1', 'mark': q1, 'others': q2 + q3 + m + f, 'highest': 10},
           {'assessment': 'quiz2', 'mark': q2, 'others': q1 + q3 + m + f, 'highest': 10},
           {'assessment': 'quiz3', 'mark': q3, 'others': q1 + q2 + m + f, 'highest': 10},
           {'assessment': 'midterm', 'mark': m, 'others': q1 + q2 + q3 + f, 'highest': 30},
           {'assessment': 'final', 'mark': f, 'others': q1 + q2 + q3 + m, 'highest': 50}], recursive := true)
         FROM marks)
SELECT semester, assessment, count(*)::BIGINT AS students, avg(mark::DOUBLE / highest * 100) AS mean_percent,
       avg(CASE WHEN mark = 0 THEN 100.0::DOUBLE ELSE 0 END) AS zero_percent,
       avg(CASE WHEN mark = highest THEN 100.0::DOUBLE ELSE 0 END) AS full_percent,
       CASE WHEN min(mark) < max(mark) AND min(others) < max(others)
            THEN corr(mark::DOUBLE, others::DOUBLE) END AS discrimination
FROM long GROUP BY semester, assessment"""


MESSAGE_REACH = """
WITH timed AS (
  SELECT n.id, n.event_type, n.channel, n.is_read, n.created_at, min(r.ts) AS reading_time
  FROM notifications n LEFT JOIN read_requests r
    ON r.recipient_id = n.recipient_id AND coalesce(r.notification_id, n.id) = n.id AND r.ts >= n.created_at
  GROUP BY ALL)
SELECT event_type, channel, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE is_read OR reading_time IS NOT NULL)::BIGINT AS read_messages,
       count(*) FILTER (WHERE is_read OR reading_time IS NOT NULL) / count(*) * 100 AS read_percent,
       count(reading_time)::BIGINT AS timed_messages,
       median((epoch_us(reading_time) - epoch_us(created_at)) / 3600000000) AS median_hours
FROM timed GROUP BY event_type, channel"""

# Every reference query, by the name of the job it checks.
ALL = {
    "validation_summary": VALIDATION_SUMMARY,
    "validation_error_counts": VALIDATION_ERROR_COUNTS,
    "fingerprint_rows": FINGERPRINT_ROWS,
    "latest_per_key": LATEST_PER_KEY,
    "dedup_stats": DEDUP_STATS,
    "rows_per_semester": ROWS_PER_SEMESTER,
    "load_history": LOAD_HISTORY,
    "grade_preview": GRADE_PREVIEW,
    "silver_grades": SILVER_GRADES,
    "tier_distribution": TIER_DISTRIBUTION,
    "grade_stats": GRADE_STATS,
    "cohort_analytics": COHORT_ANALYTICS,
    "top_cohorts": TOP_COHORTS,
    "cohort_report_from_raw": COHORT_REPORT_FROM_RAW,
    "attendance_analytics": ATTENDANCE_ANALYTICS,
    "student_summary": STUDENT_SUMMARY,
    "grade_dashboard": GRADE_DASHBOARD,
    "ml_features": ML_FEATURES,
    "at_risk_share": AT_RISK_SHARE,
    "policy_grade_gap": POLICY_GRADE_GAP,
    "regrade_audit": REGRADE_AUDIT,
    "service_scores": SERVICE_SCORES,
    "score_bands": SCORE_BANDS,
    "gender_breakdown": GENDER_BREAKDOWN,
    "attendance_impact": ATTENDANCE_IMPACT,
    "at_risk_students": AT_RISK_STUDENTS,
    "top_students": TOP_STUDENTS,
    "lookup_live_scores": LOOKUP_LIVE_SCORES,
    "paginate_scores": PAGINATE_SCORES,
    "derive_roster": DERIVE_ROSTER,
    "score_posted_notifications": SCORE_POSTED_NOTIFICATIONS,
    "at_risk_alerts": AT_RISK_ALERTS,
    "create_notifications": CREATE_NOTIFICATIONS,
    "fan_out_notifications": FAN_OUT_NOTIFICATIONS,
    "mark_read": MARK_READ,
    "mark_all_read": MARK_ALL_READ,
    "read_receipts_apply": READ_RECEIPTS_APPLY,
    "notification_inbox": NOTIFICATION_INBOX,
    "insert_scores": INSERT_SCORES,
    "validate_marks": VALIDATE_MARKS,
    "null_profile": NULL_PROFILE,
    "validate_score_entries": VALIDATE_SCORE_ENTRIES,
    "soft_delete_records": SOFT_DELETE_RECORDS,
    "search_students": SEARCH_STUDENTS,
    "filter_scores": FILTER_SCORES,
    "csv_header_check": CSV_HEADER_CHECK,
    "upload_quality": UPLOAD_QUALITY,
    "student_progress": STUDENT_PROGRESS,
    "semester_comparison": SEMESTER_COMPARISON,
    "assessment_analysis": ASSESSMENT_ANALYSIS,
    "message_reach": MESSAGE_REACH,
}
