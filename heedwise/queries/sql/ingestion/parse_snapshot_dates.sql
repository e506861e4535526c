SELECT guid, generated_date, source_file, row_no,
    sugg_posted_date, sugg_expiry_date, dismissal_date, response_date, sugg_completion_date, last_status_ts
FROM (${described_snapshots})
