-- uses: records
SELECT pr_repo AS repo, pr_number AS pr, coalesce(data ->> '$.prUrl', '') AS url, ts
FROM records
WHERE type = 'pr-link'
ORDER BY ts DESC, repo, pr, url
