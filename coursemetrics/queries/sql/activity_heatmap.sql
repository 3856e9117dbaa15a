-- uses: actions
SELECT kind, isodow(clock)::INT AS iso_weekday, hour(clock)::INT AS local_hour, count(*) AS actions,
    count(DISTINCT anon_user) AS students, 100 * count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share_pct
FROM (SELECT *, timezone('$zone', to_timestamp(moment)) AS clock FROM actions)
GROUP BY kind, iso_weekday, local_hour
