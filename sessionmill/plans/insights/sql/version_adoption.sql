-- uses: records
SELECT week, version, count(*) AS users, users / sum(users) OVER (PARTITION BY week) AS share
FROM (
    SELECT date_trunc('week', ts)::DATE AS week, user_name, last(version ORDER BY ts, insert_no)
    FROM records
    WHERE type = 'user' AND ts IS NOT NULL AND version <> '' AND user_name <> ''
    GROUP BY ALL
) AS weekly (week, user_name, version)
GROUP BY week, version
