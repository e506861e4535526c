SELECT merged.guid, merged.generated_date, merged.source_file, merged.row_no, merged.last_status_ts,
    CASE
        WHEN stored.row_no IS NULL THEN 'inserted'
        WHEN stored.generated_date = merged.generated_date THEN 'kept'
        ELSE 'updated'
    END AS merge_action
FROM (${dedup_latest_snapshot}) merged
LEFT JOIN (WITH ${first_half_snapshots} FROM (${dedup_latest_snapshot})) stored
    ON merged.guid IS NOT DISTINCT FROM stored.guid
