suggestion_snapshots AS (FROM suggestion_snapshots WHERE generated_date < DATE '2025-07-01')
