SELECT guid, generated_date, source_file, row_no,
    adopted_vod__c, actioned_vod__c, dismissed_vod__c, marked_as_complete_vod__c,
    is_accepted, is_dismissed, is_adhered, is_executed, is_ignored
FROM (${described_snapshots})
