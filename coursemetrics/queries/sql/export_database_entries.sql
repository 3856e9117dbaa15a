-- uses: last_listed, records, last_records
SELECT s.course_id, s.cmid, s.instance AS databaseid, d.name AS database_name, e.id AS entryid,
    @code(e.userid) AS anon_user, @int(e.record -> 'timecreated') AS created_unix, @local(created_unix) AS created_at,
    CASE WHEN json_type(e.record -> 'approved') = 'BOOLEAN' THEN (e.record ->> 'approved') = 'true' END AS approved
FROM last_listed s
JOIN last_records d ON d.endpoint = 'databases' AND d.course_id = s.course_id AND d.id = s.instance
JOIN records e ON e.endpoint = 'entries' AND e.course_id = s.course_id AND e.item = s.instance
WHERE s.kind = 'data'
