"""Reference SQL (DuckDB dialect) stating what several named queries return.

Each constant is a complete query over views named after the stored tables.
They are independent restatements used to test the Spark queries, written
for clarity rather than speed: no query here shares code with the operators.
"""

from __future__ import annotations

# Unicode whitespace in RE2 syntax (the same set the operators strip).
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _code(expr: str) -> str:
    return f"upper({_strip(expr)})"


_REPAIRED = f"""
repaired AS (
  SELECT m.*,
    CASE WHEN m.result = 'W' THEN 0 ELSE coalesce(m.external_marks, 0) END AS ext_r,
    CASE WHEN m.result = 'W' THEN m.internal_marks
         ELSE coalesce(m.total_marks, m.internal_marks + coalesce(m.external_marks, 0)) END AS total_r,
    coalesce(m.result, 'Unknown') AS result_r,
    {_code('m.subject_code')} AS code_key
  FROM marks m)"""

_CATALOGUE = f"""
catalogue AS (
  SELECT code_key, credits FROM (
    SELECT {_code('subject_code')} AS code_key, credits,
           row_number() OVER (PARTITION BY {_code('subject_code')} ORDER BY id) AS rn
    FROM subjects) WHERE rn = 1)"""

_GRADED = """
graded AS (
  SELECT r.*, coalesce(c.credits, 0) AS credits,
    CASE WHEN total_r BETWEEN 90 AND 100 THEN 10 WHEN total_r BETWEEN 80 AND 89 THEN 9
         WHEN total_r BETWEEN 70 AND 79 THEN 8 WHEN total_r BETWEEN 60 AND 69 THEN 7
         WHEN total_r BETWEEN 55 AND 59 THEN 6 WHEN total_r BETWEEN 50 AND 54 THEN 5
         WHEN total_r BETWEEN 40 AND 49 THEN 4 ELSE 0 END AS gp
  FROM repaired r LEFT JOIN catalogue c USING (code_key))"""

_GPA = """
gpa AS (
  SELECT department, scheme, cohort_semester, run_id, coalesce(semester, 0) AS semester, usn, student_name,
    sum(credits)::BIGINT AS total_credits,
    sum(CASE WHEN result_r = 'F' THEN 0 ELSE credits * gp END)::BIGINT AS credit_points,
    sum(total_r)::BIGINT AS total_marks,
    bool_or(result_r = 'F') AS has_fail
  FROM graded GROUP BY ALL),
gpa2 AS (
  SELECT *, CASE WHEN total_credits = 0 THEN 0::DECIMAL(4,2)
                 ELSE printf('%.2f', credit_points::DOUBLE / total_credits)::DECIMAL(4,2) END AS sgpa
  FROM gpa),
classed AS (
  SELECT *, (sgpa * 10)::DECIMAL(5,1) AS percentage, (total_credits * sgpa)::DECIMAL(12,2) AS total_cgp,
    CASE WHEN has_fail THEN 'Fail'
         WHEN sgpa * 10 >= 70 THEN 'First Class with Distinction (FCD)'
         WHEN sgpa * 10 >= 60 THEN 'First Class (FC)'
         WHEN sgpa * 10 >= 35 THEN 'Second Class (SC)' ELSE 'Fail' END AS class
  FROM gpa2),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY department, scheme, cohort_semester, run_id ORDER BY sgpa DESC)::INT AS rank
  FROM classed)"""

_GRADING = f"WITH {_REPAIRED},{_CATALOGUE},{_GRADED},{_GPA}"

REPAIR_MARKS_SQL = f"""WITH {_REPAIRED}
SELECT id, internal_marks, ext_r AS external_marks, total_r AS total_marks, result_r AS result FROM repaired"""

ATTACH_CREDITS_SQL = f"""WITH {_REPAIRED},{_CATALOGUE}
SELECT r.id, r.subject_code, coalesce(c.credits, 0) AS credits FROM repaired r LEFT JOIN catalogue c USING (code_key)"""

GRADE_MARKS_SQL = f"""WITH {_REPAIRED},{_CATALOGUE},{_GRADED}
SELECT id, total_r AS total_marks, credits, gp AS grade_point,
       CASE WHEN result_r = 'F' THEN 0 ELSE credits * gp END AS credit_points FROM graded"""

CLASSIFY_SUBJECT_SQL = f"""WITH {_REPAIRED}
SELECT id, total_r AS total_marks,
  CASE WHEN result_r = 'F' THEN 'Fail' WHEN total_r >= 70 THEN 'FCD' WHEN total_r >= 60 THEN 'FC'
       WHEN total_r >= 35 THEN 'SC' ELSE 'Fail' END AS subject_class
FROM repaired"""

SEMESTER_GPA_SQL = f"""{_GRADING}
SELECT department, scheme, cohort_semester, run_id, semester, usn, student_name,
       total_credits, credit_points, total_marks, has_fail, sgpa FROM gpa2"""

CLASSIFY_STUDENT_SQL = f"""{_GRADING}
SELECT department, scheme, cohort_semester, run_id, semester, usn, student_name, sgpa, percentage, total_cgp, class
FROM classed"""

RANK_STUDENTS_SQL = f"""{_GRADING}
SELECT department, scheme, cohort_semester, run_id, semester, usn, student_name, sgpa, rank FROM ranked"""

TOPPERS_SQL = f"""{_GRADING}
SELECT department, scheme, cohort_semester, run_id, semester, usn, student_name, sgpa, rank FROM ranked
WHERE rank <= 3"""

FAILED_STUDENTS_SQL = f"""{_GRADING}
SELECT department, scheme, cohort_semester, run_id, semester, usn, student_name, sgpa,
  count(*) OVER (PARTITION BY department, scheme, cohort_semester, run_id) AS n_failed_in_run
FROM classed WHERE class = 'Fail'"""

GRADE_COHORTS_SQL = f"""{_GRADING}
SELECT department, scheme, cohort_semester, run_id, semester, usn, student_name, total_credits, credit_points,
       total_marks, has_fail, sgpa, total_cgp, percentage, class, rank FROM ranked"""

RECORD_SGPA_RUN_SQL = f"""{_GRADING}
SELECT run_id, department, scheme, cohort_semester, usn, semester, student_name, sgpa FROM gpa2"""

RESULT_SHEET_SQL = f"""{_GRADING},
lists AS (
  SELECT department, scheme, cohort_semester, run_id, coalesce(semester, 0) AS semester, usn, student_name,
    list(struct_pack(subject_code := subject_code, subject_name := subject_name,
                     internal_marks := internal_marks, external_marks := ext_r, total_marks := total_r,
                     result := result_r, credits := credits, grade_point := gp,
                     credit_points := CASE WHEN result_r = 'F' THEN 0 ELSE credits * gp END)
         ORDER BY path, row_pos, id) AS subjects
  FROM graded GROUP BY ALL)
SELECT department, scheme, cohort_semester, run_id, semester, usn, student_name, l.subjects, total_cgp,
       total_credits, sgpa, total_marks, percentage, class, rank
FROM ranked JOIN lists l USING (department, scheme, cohort_semester, run_id, semester, usn, student_name)"""

REGRADE_AFTER_CORRECTIONS_SQL = GRADE_COHORTS_SQL.replace(
    "FROM marks m)",
    """FROM (
    SELECT mk.id, mk.department, mk.scheme, mk.cohort_semester, mk.run_id, mk.path, mk.row_pos, mk.usn,
      mk.student_name, mk.semester, mk.subject_code, mk.subject_name,
      CASE WHEN e.mark_id IS NULL THEN mk.internal_marks ELSE e.internal_marks END AS internal_marks,
      CASE WHEN e.mark_id IS NULL THEN mk.external_marks ELSE e.external_marks END AS external_marks,
      CASE WHEN e.mark_id IS NULL THEN mk.total_marks ELSE e.total_marks END AS total_marks,
      CASE WHEN e.mark_id IS NULL THEN mk.result ELSE e.result END AS result,
      mk.announced_date, mk.loaded_at
    FROM marks mk LEFT JOIN (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mark_id ORDER BY edit_seq DESC) AS rn FROM mark_edits)
      WHERE rn = 1) e ON e.mark_id = mk.id) m)""",
)

_DISTRIBUTION = f"""WITH {_REPAIRED},
classed AS (
  SELECT *, CASE WHEN result_r = 'F' THEN 'Fail' WHEN total_r >= 70 THEN 'FCD' WHEN total_r >= 60 THEN 'FC'
                 WHEN total_r >= 35 THEN 'SC' ELSE 'Fail' END AS cls,
            @withheld AS wh
  FROM repaired)
SELECT department, scheme, cohort_semester, run_id, subject_code, count(*) AS n_total,
  count(*) FILTER (WHERE NOT wh AND cls = 'FCD') AS n_fcd, count(*) FILTER (WHERE NOT wh AND cls = 'FC') AS n_fc,
  count(*) FILTER (WHERE NOT wh AND cls = 'SC') AS n_sc, count(*) FILTER (WHERE NOT wh AND cls = 'Fail') AS n_fail,
  count(*) FILTER (WHERE wh) AS n_withheld
FROM classed GROUP BY ALL"""

SUBJECT_DISTRIBUTION_SQL = _DISTRIBUTION.replace("@withheld", "false")
SUBJECT_DISTRIBUTION_WITHHELD_SQL = _DISTRIBUTION.replace("@withheld", "coalesce(result = 'W', false)")

SUBJECT_TOPPERS_SQL = f"""WITH {_REPAIRED},
rk AS (SELECT *, dense_rank() OVER (PARTITION BY department, scheme, cohort_semester, run_id, subject_code
                                   ORDER BY total_r DESC)::INT AS rank FROM repaired)
SELECT id, department, scheme, cohort_semester, run_id, subject_code, usn, student_name, total_r AS total_marks, rank
FROM rk WHERE rank <= 3"""

SUBJECT_TRENDS_SQL = f"""WITH {_REPAIRED},
per AS (
  SELECT code_key AS subject_code, scheme, count(*) AS n_rows, avg(total_r) AS mean_total,
    avg(CASE WHEN result_r = 'F' OR total_r < 35 THEN 0.0 ELSE 1.0 END) AS pass_rate
  FROM repaired GROUP BY ALL)
SELECT a.subject_code, a.scheme, a.n_rows, a.mean_total, a.pass_rate, b.scheme AS prev_scheme,
       a.mean_total - b.mean_total AS delta_mean, a.pass_rate - b.pass_rate AS delta_pass_rate
FROM per a LEFT JOIN per b ON b.subject_code = a.subject_code
  AND b.scheme = (SELECT max(c.scheme) FROM per c WHERE c.subject_code = a.subject_code AND c.scheme < a.scheme)"""

COHORT_SUMMARY_SQL = f"""{_GRADING}
SELECT department, scheme, cohort_semester, run_id, count(*) AS n_students, avg(sgpa::DOUBLE) AS mean_sgpa,
  count(*) FILTER (WHERE class = 'First Class with Distinction (FCD)') AS n_fcd,
  count(*) FILTER (WHERE class = 'First Class (FC)') AS n_fc,
  count(*) FILTER (WHERE class = 'Second Class (SC)') AS n_sc,
  count(*) FILTER (WHERE class = 'Fail') AS n_fail,
  1 - (count(*) FILTER (WHERE class = 'Fail'))::DOUBLE / count(*) AS pass_rate,
  max(sgpa) AS top_sgpa
FROM classed GROUP BY ALL"""

DEPARTMENT_PASS_RATES_SQL = f"""{_GRADING},
newest AS (SELECT *, max(run_id) OVER (PARTITION BY department, scheme, cohort_semester) AS top_run FROM classed)
SELECT department, scheme, cohort_semester, run_id, count(*) AS n_students,
  count(*) FILTER (WHERE class <> 'Fail') AS n_passed,
  (count(*) FILTER (WHERE class <> 'Fail'))::DOUBLE / count(*) AS pass_rate
FROM newest WHERE run_id = top_run GROUP BY ALL"""

SUBJECT_BOTTLENECKS_SQL = f"""WITH attempts AS (
  SELECT usn, {_code('subject_code')} AS subject_code, bool_or(coalesce(result = 'F', false)) AS failed_once,
    first(coalesce(result = 'F', false) ORDER BY announced_date DESC NULLS LAST, run_id DESC NULLS LAST, id DESC NULLS LAST,
          coalesce(result = 'F', false) DESC) AS open_now
  FROM marks GROUP BY ALL)
SELECT subject_code, count(*) AS n_students, count(*) FILTER (WHERE NOT failed_once) AS n_never_failed,
  count(*) FILTER (WHERE failed_once AND NOT open_now) AS n_cleared, count(*) FILTER (WHERE open_now) AS n_open,
  count(*) FILTER (WHERE failed_once AND NOT open_now) / nullif(count(*) FILTER (WHERE failed_once), 0) AS clear_rate
FROM attempts GROUP BY subject_code"""

REVALUATION_CHANGES_SQL = f"""WITH {_REPAIRED},
standing AS (
  SELECT department, scheme, cohort_semester, usn, code_key AS subject_code, run_id, total_r AS total_marks, result_r AS result
  FROM repaired WHERE run_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY department, scheme, cohort_semester, usn, code_key, run_id
    ORDER BY id DESC NULLS LAST, total_r DESC NULLS LAST, result_r DESC) = 1),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY department, scheme, cohort_semester, usn, subject_code ORDER BY run_id) AS k FROM standing)
SELECT n.department, n.scheme, n.cohort_semester, n.run_id, n.usn, n.subject_code, p.run_id AS prev_run_id,
  p.total_marks AS prev_total, n.total_marks, p.result AS prev_result, n.result,
  CASE WHEN p.result = 'F' AND n.result <> 'F' THEN 'cleared' WHEN n.result = 'F' AND p.result <> 'F' THEN 'failed' ELSE 'changed' END AS outcome
FROM numbered n JOIN numbered p ON n.k = p.k + 1 AND n.department IS NOT DISTINCT FROM p.department
  AND n.scheme IS NOT DISTINCT FROM p.scheme AND n.cohort_semester IS NOT DISTINCT FROM p.cohort_semester
  AND n.usn IS NOT DISTINCT FROM p.usn AND n.subject_code IS NOT DISTINCT FROM p.subject_code
WHERE n.total_marks IS DISTINCT FROM p.total_marks OR n.result <> p.result"""

PENDING_BACKLOGS_SQL = f"""WITH {_REPAIRED},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY usn, code_key
                               ORDER BY announced_date DESC NULLS LAST, run_id DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY usn, code_key) AS attempts,
         count(*) FILTER (WHERE result = 'F') OVER (PARTITION BY usn, code_key) AS failed_attempts
  FROM repaired)
SELECT usn, code_key AS subject_code, attempts, failed_attempts, announced_date AS last_date, run_id AS last_run_id
FROM ordered WHERE rn = 1 AND result = 'F'"""

STUDENT_BACKLOG_SUMMARY_SQL = f"""WITH {_CATALOGUE},
pending AS ({PENDING_BACKLOGS_SQL})
SELECT usn, count(*) AS n_backlogs, sum(coalesce(c.credits, 0))::BIGINT AS backlog_credits,
  sum(failed_attempts)::BIGINT AS failed_attempts, min(last_date) AS oldest_last_date,
  list_sort(list(subject_code)) AS codes
FROM pending p LEFT JOIN catalogue c ON c.code_key = p.subject_code GROUP BY usn"""

SUBJECT_PASS_HISTORY_SQL = f"""
WITH per_run AS (
  SELECT department, scheme, cohort_semester, run_id, {_code('subject_code')} AS subject_code,
    count(*) AS n_rows, count(*) FILTER (WHERE result = 'F') AS n_failed
  FROM marks GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY department, scheme, cohort_semester, subject_code ORDER BY run_id) AS first_pos,
    row_number() OVER (PARTITION BY department, scheme, cohort_semester, subject_code ORDER BY run_id DESC) AS last_pos,
    count(*) OVER (PARTITION BY department, scheme, cohort_semester, subject_code) AS n_runs,
    1.0 - n_failed / n_rows AS pass_rate
  FROM per_run)
SELECT f.department, f.scheme, f.cohort_semester, f.subject_code, f.n_runs, f.run_id AS first_run_id,
  f.pass_rate AS first_pass_rate, l.run_id AS newest_run_id, l.n_rows, l.n_failed, l.pass_rate AS newest_pass_rate,
  l.pass_rate - f.pass_rate AS pass_rate_change
FROM ranked f JOIN ranked l
  ON l.department IS NOT DISTINCT FROM f.department AND l.scheme IS NOT DISTINCT FROM f.scheme
 AND l.cohort_semester IS NOT DISTINCT FROM f.cohort_semester AND l.subject_code IS NOT DISTINCT FROM f.subject_code
WHERE f.first_pos = 1 AND l.last_pos = 1"""

LATE_ARRIVALS_SQL = """
SELECT department, scheme, cohort_semester, run_id, count(*) AS n_rows,
  count(*) FILTER (WHERE announced_date IS NULL) AS n_undated,
  count(*) FILTER (WHERE date_diff('day', announced_date, (loaded_at AT TIME ZONE 'UTC')::DATE) > 60) AS n_late,
  max(date_diff('day', announced_date, (loaded_at AT TIME ZONE 'UTC')::DATE))::INT AS max_delay_days
FROM marks GROUP BY ALL"""

LATEST_MARKS_SQL = f"""WITH {_REPAIRED},
o AS (SELECT *, coalesce(semester, 0) AS sem,
        row_number() OVER (PARTITION BY usn, coalesce(semester, 0), code_key
                           ORDER BY run_id DESC, loaded_at DESC, id DESC) AS rn,
        count(DISTINCT run_id) OVER (PARTITION BY usn, coalesce(semester, 0), code_key) AS versions
      FROM repaired)
SELECT usn, sem AS semester, code_key AS subject_code, id, run_id, internal_marks, external_marks, total_marks,
       result, versions
FROM o WHERE rn = 1"""

DEDUPE_MARKS_SQL = """
SELECT min(id) AS id, count(*) AS copies FROM marks
GROUP BY department, scheme, cohort_semester, run_id, path, row_pos, usn, student_name, semester, subject_code,
         subject_name, internal_marks, external_marks, total_marks, result, announced_date"""

APPLY_CORRECTIONS_SQL = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mark_id ORDER BY edit_seq DESC) AS rn
                          FROM mark_edits) WHERE rn = 1)
SELECT m.id,
  CASE WHEN e.mark_id IS NULL THEN m.internal_marks ELSE e.internal_marks END AS internal_marks,
  CASE WHEN e.mark_id IS NULL THEN m.external_marks ELSE e.external_marks END AS external_marks,
  CASE WHEN e.mark_id IS NULL THEN m.total_marks ELSE e.total_marks END AS total_marks,
  CASE WHEN e.mark_id IS NULL THEN m.result ELSE e.result END AS result,
  e.mark_id IS NOT NULL AS edited, e.edit_seq
FROM marks m LEFT JOIN e ON e.mark_id = m.id"""

UNKNOWN_SUBJECTS_SQL = f"""WITH {_REPAIRED}
SELECT code_key AS subject_code, count(*) AS n_rows, count(DISTINCT usn) AS n_students, min(loaded_at) AS first_seen
FROM repaired WHERE code_key NOT IN (SELECT {_code('subject_code')} FROM subjects) GROUP BY ALL"""

REGISTER_SUBJECTS_SQL = f"""WITH {_REPAIRED},
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code_key ORDER BY id) AS rn FROM repaired
                          WHERE code_key NOT IN (SELECT {_code('subject_code')} FROM subjects)) WHERE rn = 1)
SELECT id, subject_code, subject_name, credits, year, semester FROM subjects
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM subjects) + row_number() OVER (ORDER BY code_key) AS id,
       code_key AS subject_code, {_strip('subject_name')} AS subject_name, NULL::INT AS credits,
       scheme AS year, semester
FROM firsts"""

LATEST_SGPA_SQL = """
SELECT usn, semester, id, student_name, sgpa, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY usn, semester ORDER BY id DESC) AS rn,
         count(*) OVER (PARTITION BY usn, semester) AS versions FROM sgpa_history) WHERE rn = 1"""

STUDENT_HISTORY_SQL = f"""WITH latest AS ({LATEST_SGPA_SQL}),
st AS (SELECT * FROM latest WHERE usn IN (SELECT usn FROM roster)),
names AS (SELECT usn, arg_min(student_name, semester) AS display_name FROM st
          WHERE student_name IS NOT NULL AND student_name <> '' GROUP BY usn)
SELECT st.usn, st.semester, st.sgpa, names.display_name FROM st LEFT JOIN names USING (usn)
ORDER BY st.usn, st.semester"""

SGPA_TREND_SQL = f"""WITH latest AS ({LATEST_SGPA_SQL}),
l AS (SELECT * FROM latest WHERE semester >= 1)
SELECT usn, semester, sgpa, lag(semester) OVER w AS prev_semester, lag(sgpa) OVER w AS prev_sgpa,
       (sgpa - lag(sgpa) OVER w)::DECIMAL(5,2) AS change
FROM l WINDOW w AS (PARTITION BY usn ORDER BY semester)"""

_CUMULATIVE = """
cum AS (
  SELECT usn, sum((sgpa * 100)::BIGINT * total_credits) AS num, sum(total_credits) AS den
  FROM {ledger} WHERE semester <= {upto} GROUP BY usn),
stamped AS (
  SELECT l.*, CASE WHEN l.semester <= {upto} THEN
      CASE WHEN c.den = 0 THEN 0::DECIMAL(4,2)
           ELSE (((2 * c.num + c.den) // (2 * c.den)) / 100.0)::DECIMAL(4,2) END
    ELSE l.cgpa END AS cgpa_new
  FROM {ledger} l LEFT JOIN cum c USING (usn))"""

def _cumulative(ledger: str, upto: int) -> str:
    return _CUMULATIVE.replace("{ledger}", ledger).replace("{upto}", str(upto))


CUMULATIVE_GPA_SQL = f"""WITH {_cumulative('ledger', 6)}
SELECT usn, semester, cgpa_new AS cgpa FROM stamped"""

CGPA_REPORT_SQL = f"""WITH {_cumulative('ledger', 6)}
SELECT department, scheme, usn, student_name,
  {', '.join(f'max(sgpa) FILTER (WHERE semester = {i}) AS sem_{i}' for i in range(1, 7))},
  max(cgpa_new) AS cgpa
FROM stamped WHERE semester <= 6 GROUP BY ALL"""

_UPSERT = f"""
{_GRADING.removeprefix('WITH ')},
upd AS (
  SELECT usn, semester,
    arg_min(student_name, (run_id, department, scheme, cohort_semester, student_name)) AS first_name,
    arg_min(scheme, (run_id, department, scheme, cohort_semester, student_name)) AS first_scheme,
    arg_max(sgpa, (run_id, department, scheme, cohort_semester, student_name)) AS last_sgpa,
    arg_max(total_credits, (run_id, department, scheme, cohort_semester, student_name))::INT AS last_credits,
    arg_max(department, (run_id, department, scheme, cohort_semester, student_name)) AS last_department
  FROM classed GROUP BY usn, semester),
led AS (SELECT DISTINCT * FROM ledger),
merged AS (
  SELECT coalesce(l.usn, u.usn) AS usn,
    CASE WHEN l.usn IS NOT NULL THEN l.student_name ELSE u.first_name END AS student_name,
    CASE WHEN u.usn IS NOT NULL THEN u.last_department ELSE l.department END AS department,
    coalesce(l.semester, u.semester) AS semester,
    CASE WHEN l.usn IS NOT NULL THEN l.scheme ELSE u.first_scheme END AS scheme,
    CASE WHEN u.usn IS NOT NULL THEN u.last_sgpa ELSE l.sgpa END AS sgpa,
    CASE WHEN u.usn IS NOT NULL THEN u.last_credits ELSE l.total_credits END AS total_credits,
    l.cgpa
  FROM led l FULL OUTER JOIN upd u ON l.usn = u.usn AND l.semester = u.semester)"""

UPSERT_LEDGER_SQL = f"""WITH {_UPSERT}
SELECT usn, student_name, department, semester, scheme, sgpa, total_credits, cgpa FROM merged"""

IMPORT_RESULT_SHEETS_SQL = f"""WITH {_UPSERT},
sums AS (
  SELECT a.usn, a.semester, sum((b.sgpa * 100)::BIGINT * b.total_credits) AS num, sum(b.total_credits) AS den
  FROM merged a JOIN merged b ON a.usn = b.usn AND b.semester <= a.semester GROUP BY ALL)
SELECT m.usn, student_name, department, m.semester, scheme, sgpa, total_credits,
  CASE WHEN den = 0 THEN 0::DECIMAL(4,2) ELSE (((2 * num + den) // (2 * den)) / 100.0)::DECIMAL(4,2) END AS cgpa
FROM merged m LEFT JOIN sums s ON m.usn = s.usn AND m.semester = s.semester"""

CGPA_HISTORY_SQL = f"""WITH {_UPSERT},{_cumulative('merged', 8)}
SELECT usn, student_name, department, semester, scheme, sgpa, total_credits, cgpa_new AS cgpa FROM stamped"""

NAME_MISMATCHES_SQL = """
SELECT DISTINCT p.usn, p.student_name, r.student_name AS roster_name
FROM (SELECT DISTINCT usn, student_name FROM marks) p JOIN roster r ON r.usn = p.usn
WHERE r.student_name IS NOT NULL AND r.student_name <> p.student_name"""

UNREGISTERED_STUDENTS_SQL = """
SELECT usn, student_name, count(*) AS n_rows FROM marks WHERE usn NOT IN (SELECT usn FROM roster WHERE usn IS NOT NULL)
GROUP BY ALL"""

MISSING_RESULTS_SQL = """
WITH active AS (SELECT DISTINCT department, scheme FROM roster WHERE usn IN (SELECT usn FROM marks))
SELECT DISTINCT r.usn, r.student_name, r.department, r.scheme FROM roster r
WHERE r.student_name IS NOT NULL
  AND EXISTS (SELECT 1 FROM active a WHERE a.department IS NOT DISTINCT FROM r.department
                                     AND a.scheme IS NOT DISTINCT FROM r.scheme)
  AND NOT EXISTS (SELECT 1 FROM marks m WHERE m.usn = r.usn AND m.student_name = r.student_name)"""

RECONCILE_ROSTER_SQL = f"""
SELECT 'name_mismatch' AS kind, usn, student_name, roster_name FROM ({NAME_MISMATCHES_SQL})
UNION
SELECT 'unregistered', usn, student_name, NULL FROM (SELECT DISTINCT usn, student_name FROM marks)
  WHERE usn NOT IN (SELECT usn FROM roster WHERE usn IS NOT NULL)
UNION
SELECT 'missing', usn, student_name, NULL FROM ({MISSING_RESULTS_SQL})"""

HEADCOUNT_CHECK_SQL = """
WITH e AS (SELECT department, scheme, count(DISTINCT usn) AS n FROM marks GROUP BY ALL),
r AS (SELECT department, scheme, count(*) AS n FROM roster GROUP BY ALL)
SELECT coalesce(e.department, r.department) AS department, coalesce(e.scheme, r.scheme) AS scheme,
  coalesce(e.n, 0) AS n_extracted, coalesce(r.n, 0) AS n_roster, coalesce(r.n, 0) - coalesce(e.n, 0) AS difference
FROM e FULL OUTER JOIN r ON e.department IS NOT DISTINCT FROM r.department AND e.scheme IS NOT DISTINCT FROM r.scheme"""

ADMIT_UPLOADS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN department IS NULL OR department = '' OR scheme IS NULL OR cohort_semester IS NULL
                 THEN 'missing_field'
                 WHEN NOT lower(file_name) LIKE '%.pdf' THEN 'bad_extension' END AS early
  FROM uploads),
w AS (
  SELECT *, row_number() OVER (PARTITION BY department, scheme, cohort_semester, file_name
                               ORDER BY uploaded_at DESC, upload_id DESC) AS rn
  FROM s WHERE early IS NULL)
SELECT s.upload_id, s.run_id, s.file_name,
  CASE WHEN s.early = 'missing_field' THEN NULL
       ELSE s.department || '/' || s.scheme || '/' || s.cohort_semester || '/' || s.file_name END AS target_path,
  coalesce(s.early, CASE WHEN w.rn > 1 THEN 'replaced' END) IS NULL AS accepted,
  coalesce(s.early, CASE WHEN w.rn > 1 THEN 'replaced' END) AS reject_reason
FROM s LEFT JOIN w USING (upload_id)"""

CARD_CATALOG_SQL = """
WITH c AS (SELECT *, regexp_extract(path, '[^/]*$') AS name FROM cards)
SELECT path, max(department) AS department, max(scheme) AS scheme, max(cohort_semester) AS cohort_semester,
  CASE WHEN max(name) LIKE '%\\_%' ESCAPE '\\' THEN split_part(max(name), '_', 1)
       ELSE left(max(name), length(max(name)) - 4) END AS usn,
  count(*) AS versions, max(uploaded_at) AS latest_upload, max(run_id) AS latest_run_id
FROM c WHERE lower(name) LIKE '%.pdf' GROUP BY path"""

CLEAN_TERMS_SQL = f"""
SELECT lower({_strip('text')}) AS word, label, count(*) AS n FROM terms
WHERE text IS NOT NULL AND {_strip('text')} <> '' AND label IN (0, 1) GROUP BY ALL"""

STORED_DIFFICULTY_SQL = """
SELECT syllabus_id, semester, analysis_id, run_id, most_code, most_name, least_code, least_name, subjects, n_analyses
FROM (SELECT *, row_number() OVER (PARTITION BY syllabus_id, semester ORDER BY run_id DESC, analysis_id DESC) AS rn,
             count(*) OVER (PARTITION BY syllabus_id, semester) AS n_analyses FROM difficulty_runs) WHERE rn = 1"""

UPLOAD_WINDOW_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 DAY, uploaded_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
  department, scheme, cohort_semester, count(*) AS n_files, count(*) FILTER (WHERE lower(file_name) LIKE '%.pdf') AS n_pdf
FROM uploads GROUP BY ALL"""

CLEAN_SUBJECT_NAMES_SQL = f"""
SELECT id, subject_name,
  left(regexp_replace(regexp_replace(regexp_replace({_strip('subject_name')}, '[\\n\\r]', ' ', 'g'),
       '[^A-Za-z0-9\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]', '', 'g'),
       '{_WS}+', ' ', 'g'), 100) AS clean_name
FROM marks"""

INVALID_TERMS_SQL = f"""
SELECT * FROM (
  SELECT text, label,
    CASE WHEN text IS NULL THEN 'null_text' WHEN {_strip('text')} = '' THEN 'empty_text'
         WHEN label IS NULL THEN 'null_label' WHEN label NOT IN (0, 1) THEN 'bad_label' END AS reason
  FROM terms) WHERE reason IS NOT NULL"""

ORPHAN_EDITS_SQL = """
SELECT * FROM mark_edits e WHERE NOT EXISTS (SELECT 1 FROM marks m WHERE m.id = e.mark_id)"""

TERM_COUNTS_SQL = """
WITH d AS (SELECT regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}') AS tokens FROM terms WHERE text IS NOT NULL),
u AS (SELECT tokens, unnest(list_distinct(tokens)) AS token FROM d)
SELECT token, count(*) AS n_docs, sum(len(list_filter(tokens, lambda t: t = token))) AS n_occurrences FROM u GROUP BY token"""


BATCH_PROGRESS_SQL = f"""
WITH batch AS (SELECT DISTINCT department, scheme, usn FROM roster WHERE department IS NOT NULL),
semesters AS (SELECT unnest(range(1, 9))::INT AS semester),
rows_of AS (SELECT usn, cohort_semester AS taken, {_code('subject_code')} AS code, announced_date, run_id, id,
            coalesce(result = 'F', false) AS failed FROM marks WHERE cohort_semester BETWEEN 1 AND 8),
upto AS (SELECT s.semester, r.* FROM semesters s JOIN rows_of r ON r.taken <= s.semester),
latest AS (SELECT *, row_number() OVER (PARTITION BY semester, usn, code
             ORDER BY announced_date DESC NULLS LAST, run_id DESC NULLS LAST, id DESC) AS rn FROM upto),
student AS (SELECT semester, usn, count(DISTINCT taken) = semester AS unbroken, bool_or(taken = semester) AS appeared,
            bool_or(failed) AS ever_failed, bool_or(failed AND rn = 1) AS open FROM latest GROUP BY semester, usn)
SELECT b.department, b.scheme, s.semester, count(*) AS n_enrolled,
  count(*) FILTER (t.appeared) AS n_appeared,
  count(*) FILTER (t.unbroken AND NOT t.ever_failed) AS n_never_failed,
  count(*) FILTER (t.unbroken AND NOT t.open) AS n_clear
FROM batch b CROSS JOIN semesters s LEFT JOIN student t ON t.usn = b.usn AND t.semester = s.semester GROUP BY ALL"""

DIFFICULTY_VS_RESULTS_SQL = f"""
WITH {_REPAIRED},
newest AS (SELECT *, row_number() OVER (PARTITION BY syllabus_id, semester ORDER BY run_id DESC, analysis_id DESC) AS rn FROM difficulty_runs),
entry AS (SELECT syllabus_id, semester, unnest(subjects) AS s FROM newest WHERE rn = 1),
predicted AS (SELECT syllabus_id, semester, {_code('s.code')} AS subject_code, min(s.rank)::INT AS predicted_rank
              FROM entry WHERE s.code IS NOT NULL GROUP BY ALL),
results AS (SELECT code_key AS subject_code, count(*) AS n_rows, avg(total_r) AS mean_total,
            count(*) FILTER (result_r = 'F') / count(*) AS fail_rate FROM repaired GROUP BY ALL),
compared AS (SELECT * FROM predicted LEFT JOIN results USING (subject_code)),
placed AS (SELECT *, CASE WHEN mean_total IS NOT NULL THEN 1 + (SELECT count(*) FROM compared o
             WHERE o.syllabus_id = c.syllabus_id AND o.semester = c.semester AND o.mean_total < c.mean_total) END::INT AS actual_rank
           FROM compared c)
SELECT syllabus_id, semester, subject_code, predicted_rank, coalesce(n_rows, 0) AS n_rows, mean_total, fail_rate,
  actual_rank, actual_rank - predicted_rank AS rank_gap FROM placed"""


_OFFICIAL = f"""
edit AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mark_id ORDER BY edit_seq DESC) AS rn FROM mark_edits) WHERE rn = 1),
corrected AS (
  SELECT m.* REPLACE (
      CASE WHEN e.mark_id IS NULL THEN m.internal_marks ELSE e.internal_marks END AS internal_marks,
      CASE WHEN e.mark_id IS NULL THEN m.external_marks ELSE e.external_marks END AS external_marks,
      CASE WHEN e.mark_id IS NULL THEN m.total_marks ELSE e.total_marks END AS total_marks,
      CASE WHEN e.mark_id IS NULL THEN m.result ELSE e.result END AS result),
    e.mark_id IS NOT NULL AS edited
  FROM marks m LEFT JOIN edit e ON e.mark_id = m.id),
{_REPAIRED.replace('FROM marks m', 'FROM corrected m')},
{_CATALOGUE},
{_GRADED},
counted AS (SELECT * FROM (
  SELECT *, {_code('usn')} AS seat, coalesce(semester, 0) AS sem, row_number() OVER (
    PARTITION BY {_code('usn')}, coalesce(semester, 0), code_key ORDER BY run_id DESC, edited DESC, loaded_at DESC, id DESC) AS rn
  FROM graded) WHERE rn = 1),
summed AS (
  SELECT seat AS usn, sem AS semester, arg_max(department, id) AS department, arg_max(scheme, id) AS scheme,
    arg_max(student_name, id) AS student_name, count(*) AS n_subjects, sum(credits)::BIGINT AS total_credits,
    sum(CASE WHEN result_r = 'F' THEN 0 ELSE credits * gp END)::BIGINT AS credit_points, bool_or(result_r = 'F') AS has_fail
  FROM counted GROUP BY seat, sem),
official AS (
  SELECT *, CASE WHEN total_credits = 0 THEN 0::DECIMAL(4,2)
                 ELSE printf('%.2f', credit_points::DOUBLE / total_credits)::DECIMAL(4,2) END AS sgpa FROM summed)"""

OFFICIAL_RESULTS_SQL = f"""
WITH {_OFFICIAL}
SELECT *, CASE WHEN has_fail THEN 'Fail' WHEN sgpa >= 7 THEN 'First Class with Distinction (FCD)'
               WHEN sgpa >= 6 THEN 'First Class (FC)' WHEN sgpa >= 3.5 THEN 'Second Class (SC)' ELSE 'Fail' END AS class,
  dense_rank() OVER (PARTITION BY department, scheme, semester ORDER BY sgpa DESC)::INT AS rank
FROM official"""

AUDIT_GRADES_SQL = f"""
WITH {_OFFICIAL},
l AS (SELECT * FROM (SELECT {_code('usn')} AS seat, semester, sgpa, row_number() OVER (
        PARTITION BY {_code('usn')}, semester ORDER BY usn <> {_code('usn')}, encode(usn)) AS rn FROM ledger) WHERE rn = 1),
h AS (SELECT * FROM (SELECT {_code('usn')} AS seat, semester, sgpa, row_number() OVER (
        PARTITION BY {_code('usn')}, semester ORDER BY id DESC) AS rn FROM sgpa_history) WHERE rn = 1),
keys AS (SELECT usn, semester FROM official UNION SELECT seat, semester FROM l UNION SELECT seat, semester FROM h)
SELECT k.usn, k.semester, o.sgpa AS marks_sgpa, l.sgpa AS ledger_sgpa, h.sgpa AS history_sgpa,
  CASE WHEN o.sgpa IS NULL THEN 'no_marks' WHEN l.sgpa IS NULL OR h.sgpa IS NULL THEN 'missing'
       WHEN l.sgpa <> o.sgpa OR h.sgpa <> o.sgpa THEN 'stale' ELSE 'agrees' END AS status
FROM keys k LEFT JOIN official o USING (usn, semester)
LEFT JOIN l ON l.seat = k.usn AND l.semester = k.semester LEFT JOIN h ON h.seat = k.usn AND h.semester = k.semester"""

TRANSCRIPTS_SQL = f"""
WITH {_REPAIRED}, {_CATALOGUE}, {_GRADED},
latest AS (SELECT *, CASE WHEN result_r = 'F' THEN 0 ELSE credits * gp END AS points FROM (
  SELECT *, row_number() OVER (PARTITION BY usn, code_key ORDER BY announced_date DESC NULLS LAST, run_id DESC NULLS LAST, id DESC) AS rn
  FROM graded) WHERE rn = 1),
students AS (SELECT usn, arg_max(student_name, id) AS student_name FROM marks GROUP BY usn)
SELECT usn, any_value(student_name) AS student_name,
  list(struct_pack(subject_code := code_key, subject_name := subject_name, semester := coalesce(semester, 0), total_marks := total_r,
       result := result_r, credits := credits, grade_point := gp, credit_points := points) ORDER BY encode(code_key)) AS courses,
  sum(credits)::BIGINT AS total_credits, coalesce(sum(credits) FILTER (points > 0), 0)::BIGINT AS earned_credits,
  count(*) FILTER (result_r = 'F') AS n_failed,
  (CASE WHEN sum(credits) = 0 THEN 0 ELSE (200 * sum(points) + sum(credits)) // (2 * sum(credits)) END)::INT / 100 AS cgpa
FROM (SELECT latest.* EXCLUDE (student_name), students.student_name FROM latest JOIN students USING (usn)) GROUP BY usn"""

FAILURE_CHAINS_SQL = f"""
WITH first AS (SELECT * FROM (
  SELECT {_code('usn')} AS usn, {_code('subject_code')} AS code, cohort_semester AS taken, coalesce(result = 'F', false) AS failed,
    row_number() OVER (PARTITION BY {_code('usn')}, {_code('subject_code')} ORDER BY cohort_semester, run_id, id) AS rn
  FROM marks) WHERE rn = 1)
SELECT f.code AS first_code, l.code AS later_code, count(*) AS n_students, count(*) FILTER (f.failed) AS n_failed_first,
  avg(l.failed::INT) FILTER (f.failed) AS rate_after_fail, avg(l.failed::INT) FILTER (NOT f.failed) AS rate_after_pass
FROM first f JOIN first l ON f.usn = l.usn AND f.taken < l.taken GROUP BY ALL"""

FILL_MISSING_CREDITS_SQL = f"""
WITH {_REPAIRED}, {_CATALOGUE}, {_GRADED},
parts AS (SELECT syllabus_id, uploaded_at, generate_subscripts(p, 1) AS n, unnest(p) AS print
          FROM (SELECT syllabus_id, uploaded_at, string_split(text, 'Course Code') AS p FROM syllabi)),
prints AS (SELECT syllabus_id, uploaded_at, n, upper(regexp_extract(print, '^\\s+(\\S+)', 1)) AS code_key,
             try_cast(regexp_extract(print, '\\nCREDITS[ \\t]+([0-9]{{1,2}})[ \\t]*(\\n|$)', 1) AS INT) AS printed FROM parts WHERE n > 1),
newest AS (SELECT code_key, printed FROM (SELECT *, row_number() OVER (PARTITION BY code_key ORDER BY uploaded_at DESC, syllabus_id DESC, n) AS rn
             FROM prints WHERE printed IS NOT NULL) WHERE rn = 1),
regraded AS (SELECT g.*, CASE WHEN c.credits IS NULL THEN coalesce(p.printed, 0) ELSE g.credits END AS filled
             FROM graded g LEFT JOIN catalogue c USING (code_key) LEFT JOIN newest p USING (code_key)),
sums AS (SELECT department, scheme, cohort_semester, run_id, coalesce(semester, 0) AS semester, usn, student_name,
    sum(credits)::BIGINT AS old_credits, sum(filled)::BIGINT AS new_credits,
    sum(CASE WHEN result_r = 'F' THEN 0 ELSE credits * gp END) AS old_points,
    sum(CASE WHEN result_r = 'F' THEN 0 ELSE filled * gp END) AS new_points FROM regraded GROUP BY ALL)
SELECT * EXCLUDE (old_points, new_points),
  CASE WHEN old_credits = 0 THEN 0::DECIMAL(4,2) ELSE printf('%.2f', old_points::DOUBLE / old_credits)::DECIMAL(4,2) END AS old_sgpa,
  CASE WHEN new_credits = 0 THEN 0::DECIMAL(4,2) ELSE printf('%.2f', new_points::DOUBLE / new_credits)::DECIMAL(4,2) END AS new_sgpa
FROM sums WHERE old_credits <> new_credits"""


def all_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query stated here."""
    return {
        name.removesuffix("_SQL").lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
