WITH fresh AS (FROM (${ingest_clean_suggestions}) WHERE country = 'GB'),
earlier AS (WITH ${first_half_snapshots} FROM (${ingest_clean_suggestions}) WHERE country <> '')
SELECT country, count(*) AS row_count, sum(is_accepted)::BIGINT AS accept_count,
    sum(is_dismissed)::BIGINT AS dismiss_count, max(generated_date) AS newest_generated_date
FROM (FROM fresh UNION ALL FROM earlier ANTI JOIN fresh USING (country))
GROUP BY country
