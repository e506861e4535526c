count(*) AS suggestions,
count(DISTINCT hcp_id) AS customers,
count(DISTINCT rep_id) AS reps,
coalesce(count(*) // nullif(count(DISTINCT hcp_id), 0), 0) AS per_customer,
coalesce(count(*) // nullif(count(DISTINCT rep_id), 0), 0) AS per_rep
