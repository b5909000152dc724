-- uses: logged_labels
WITH steps AS (
    SELECT flag, verdict, lag(verdict) OVER (PARTITION BY session_id, flag ORDER BY line_no) AS was
    FROM logged_labels
    UNPIVOT INCLUDE NULLS (
        verdict FOR flag IN (remarkable, user_corrected_agent, agent_was_right, sensitive_info)
    )
)
SELECT
    flag,
    count(*) FILTER (was IS NOT NULL AND verdict IS NOT NULL) AS pairs,
    count(*) FILTER (verdict AND NOT was) AS turned_on,
    count(*) FILTER (was AND NOT verdict) AS turned_off,
    (pairs - turned_on - turned_off) / nullif(pairs, 0) AS agreement
FROM unnest(['remarkable', 'user_corrected_agent', 'agent_was_right', 'sensitive_info']) AS f (flag)
LEFT JOIN steps USING (flag)
GROUP BY flag
