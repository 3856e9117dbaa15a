-- uses: last_records
SELECT course_id, id AS cmid, @text(record -> 'modname') AS modname, @int(record -> 'instance') AS instance,
    name AS module_name, listings
FROM last_records WHERE endpoint = 'modules' AND id <> 0
