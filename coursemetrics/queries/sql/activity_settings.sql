-- uses: last_records
SELECT course_id, kind, id AS instance, name AS activity_name,
    CASE kind WHEN 'quiz' THEN @double(record -> 'sumgrades') END AS raw_max,
    CASE kind WHEN 'quiz' THEN @double(record -> 'grade') END AS scaled_max,
    CASE kind WHEN 'quiz' THEN @int(record -> 'timeopen')
        WHEN 'assign' THEN @int(record -> 'allowsubmissionsfromdate') END AS opens_unix,
    CASE kind WHEN 'quiz' THEN @int(record -> 'timeclose') WHEN 'assign' THEN @int(record -> 'duedate') END AS due_unix,
    CASE kind WHEN 'assign' THEN @int(record -> 'cutoffdate') END AS cutoff_unix,
    CASE kind WHEN 'quiz' THEN @int(record -> 'timelimit') END AS timelimit_seconds,
    CASE kind WHEN 'quiz' THEN @int(record -> 'attempts') END AS attempts_allowed
FROM last_records
JOIN (VALUES ('quizzes', 'quiz'), ('assignments', 'assign'), ('h5p activities', 'h5pactivity'), ('forums', 'forum'),
    ('databases', 'data')) AS lists(endpoint, kind) USING (endpoint)
