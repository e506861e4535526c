WITH judged AS (
    SELECT *, coalesce(fault, if(len(reasons) = expected_count, 'ok', 'wrong_length')) AS status FROM (${reason_arrays})
)
SELECT reply_id, generate_subscripts(reasons, 1)::INT AS position, status, unnest(reasons) AS reason
FROM judged WHERE status = 'ok'
UNION ALL
SELECT reply_id, 0, status, NULL FROM judged WHERE status <> 'ok' OR len(reasons) = 0
