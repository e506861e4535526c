last_status_ts DESC NULLS LAST, generated_date DESC NULLS LAST, source_file DESC, row_no DESC
