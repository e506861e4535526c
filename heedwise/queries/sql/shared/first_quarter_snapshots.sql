suggestion_snapshots AS (FROM suggestion_snapshots WHERE generated_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31')
