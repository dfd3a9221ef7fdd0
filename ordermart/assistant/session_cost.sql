-- Model calls, tokens and cost per chat session.
SELECT session_id, count(DISTINCT message_id) AS n_messages, count(span_id) AS n_model_calls,
       coalesce(sum(tokens_in), 0)::BIGINT AS input_tokens,
       coalesce(sum(tokens_out), 0)::BIGINT AS output_tokens,
       coalesce(sum(tokens_in * input_rate + tokens_out * output_rate), 0) / 1e6 AS cost,
       count(span_id) - count(input_rate) AS n_unpriced
FROM chat_messages
LEFT JOIN (
    SELECT DISTINCT span_id, message_id, model_name,
           coalesce(token_usage.input_tokens, 0) AS tokens_in,
           coalesce(token_usage.output_tokens, 0) AS tokens_out
    FROM trace_spans
    WHERE span_kind = 'llm'
) USING (message_id)
LEFT JOIN model_rates USING (model_name)
GROUP BY session_id
