SELECT guid, generated_date, source_file, row_no,
    suggestion_external_id_vod__c, record_type_name_vod__c, country, medicine,
    if(starts_with(sugg_name, 'CEI'), 'CEI', sugg_name) AS usecase,
    if(ends_with(hcp_id, 'HCO'), 'HCO', 'HCP') AS customer_type,
    dismissal_reason_clean
FROM (${described_snapshots})
