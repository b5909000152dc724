-- uses: model_answers, load_classification
WITH main AS (
    SELECT session_id, model
    FROM model_answers
    WHERE session_id <> ''
    GROUP BY session_id, model
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, model) = 1
)
SELECT
    model,
    count(*) AS sessions,
    count(label.session_id) AS labelled,
    count(*) FILTER (user_corrected_agent) AS corrected,
    count(*) FILTER (agent_was_right) AS agent_right,
    corrected / nullif(labelled, 0) AS correction_rate
FROM main
LEFT JOIN load_classification AS label ON label.session_id = main.session_id
GROUP BY model
