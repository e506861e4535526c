WITH states AS (
    SELECT DISTINCT guid, generated_date, source_file, row_no,
        CASE 1 WHEN is_executed THEN 'executed' WHEN is_accepted THEN 'accepted' WHEN is_dismissed THEN 'dismissed'
            ELSE 'ignored' END AS state
    FROM (${derive_outcome_flags})
    WHERE guid IS NOT NULL
),
steps AS (
    SELECT *,
        row_number() OVER (PARTITION BY guid ORDER BY generated_date, source_file, row_no) AS step,
        row_number() OVER (PARTITION BY guid, state ORDER BY generated_date, source_file, row_no) AS step_in_state
    FROM states
),
runs AS (
    SELECT guid, state, min(step) AS first_step, min(generated_date) AS valid_from, count(*) AS snapshots
    FROM steps
    GROUP BY guid, state, step - step_in_state
)
SELECT guid, row_number() OVER in_order::INT AS version, state, lag(state) OVER in_order AS previous_state,
    valid_from, lead(valid_from) OVER in_order AS valid_to, snapshots
FROM runs
WINDOW in_order AS (PARTITION BY guid ORDER BY first_step)
