-- uses: actions
WITH weeks AS (
    SELECT course_id, anon_user, date_trunc('week', make_timestamp(moment * 1000000))::DATE AS monday,
        min(monday) OVER (PARTITION BY course_id, anon_user) AS cohort_week
    FROM actions
)
SELECT course_id, cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since,
    count(DISTINCT anon_user) AS active_students, cohort_students,
    100 * count(DISTINCT anon_user) / cohort_students AS retention_pct
FROM weeks
JOIN (SELECT course_id, cohort_week, count(DISTINCT anon_user) AS cohort_students FROM weeks GROUP BY ALL)
    USING (course_id, cohort_week)
GROUP BY course_id, cohort_week, monday, cohort_students
