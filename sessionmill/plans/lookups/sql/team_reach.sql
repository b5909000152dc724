-- uses: records
SELECT team, count(DISTINCT user_name) AS users, count(DISTINCT project) AS projects
FROM records
GROUP BY ALL
