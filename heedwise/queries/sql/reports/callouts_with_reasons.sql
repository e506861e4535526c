WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY market, medicine, page_no) AS wanted FROM (${threshold_callouts}) WHERE shown
),
latest AS (
    SELECT *, brand AS medicine FROM (${reason_arrays})
    QUALIFY row_number() OVER (PARTITION BY market, brand, page_no ORDER BY received_at DESC, reply_id DESC) = 1
)
SELECT market, medicine, page_no, position, usecase, label, reply_id,
    if(reply_id IS NULL, 'no_reply', coalesce(fault, if(len(reasons) = wanted, 'ok', 'wrong_length'))) AS status,
    if(status = 'ok', reasons[position], '') AS reason
FROM shown LEFT JOIN latest USING (market, medicine, page_no)
