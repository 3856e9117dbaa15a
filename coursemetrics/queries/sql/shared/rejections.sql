-- The courses whose quiz or assignment export lacks an answer that it cannot do without.
-- uses: resolve_selection, answers, records
WITH essential AS (
    SELECT course_id, kind, unnest(['quizzes', 'roster']) AS endpoint FROM resolve_selection WHERE kind = 'quiz'
    UNION SELECT course_id, kind, 'assignments' FROM resolve_selection WHERE kind = 'assign'
    UNION SELECT course_id, kind, 'grades' FROM resolve_selection
    WHERE kind = 'assign' AND course_id IN (SELECT course_id FROM records WHERE endpoint = 'assignments')
)
SELECT course_id, kind FROM essential ANTI JOIN answers USING (course_id, endpoint)
UNION
SELECT s.course_id, s.kind
FROM resolve_selection s
ANTI JOIN answers a ON a.course_id = s.course_id AND a.endpoint = 'submissions' AND a.item = s.instance
WHERE s.kind = 'assign' AND s.verdict = 'ok'
