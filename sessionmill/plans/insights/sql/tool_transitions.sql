-- uses: calls
SELECT
    from_tool, to_tool, count(*) AS times, times / sum(times) OVER (PARTITION BY from_tool) AS share
FROM (
    SELECT
        tool AS from_tool,
        lead(tool) OVER (PARTITION BY session_id, path ORDER BY ts, uuid, insert_no, pos) AS to_tool
    FROM calls
    WHERE session_id <> '' AND ts IS NOT NULL
)
WHERE to_tool IS NOT NULL
GROUP BY from_tool, to_tool
