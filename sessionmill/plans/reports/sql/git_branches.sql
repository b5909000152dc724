-- uses: messages
SELECT
    git_branch AS branch, project, count(*) FILTER (type = 'user') AS user_msgs,
    count(DISTINCT session_id) AS sessions
FROM messages
WHERE git_branch <> ''
GROUP BY ALL
ORDER BY user_msgs DESC, branch, project
LIMIT 30
