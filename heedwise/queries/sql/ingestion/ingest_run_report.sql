${ingest_audit}
