-- Each session's bursts of questions, split at pauses of more than 30 minutes.
SELECT session_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_messages,
       count(*) FILTER (wants_chart) AS n_charts, count(*) FILTER (wants_report) AS n_reports
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY session_id ORDER BY sent_at) AS burst
    FROM (
        SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY session_id ORDER BY sent_at)
                            + INTERVAL 30 MINUTE AS after_pause
        FROM chat_messages
        JOIN tag_intents USING (message_id)
        WHERE session_id IS NOT NULL
    )
)
GROUP BY session_id, burst
