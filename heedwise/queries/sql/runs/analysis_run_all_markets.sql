WITH suggestion_snapshots AS (FROM suggestion_snapshots WHERE year(generated_date) = 2025),
clean AS (${suggestions})
SELECT output_name, if(EXISTS (FROM clean), row_count, 0) AS row_count
FROM (
    SELECT 'actionable_suggestions' AS output_name, count(*) AS row_count FROM clean
    UNION ALL SELECT 'kpi_overall', 1
    UNION ALL SELECT 'kpi_by_country', count(DISTINCT country) FROM clean
    UNION ALL SELECT 'kpi_by_brand', count(DISTINCT medicine) FROM clean
    UNION ALL SELECT 'kpi_by_month', count(DISTINCT [month]) FROM clean
    UNION ALL SELECT 'kpi_by_country_brand', count(DISTINCT [country, medicine]) FROM clean WHERE medicine IS NOT NULL
    UNION ALL SELECT 'kpi_by_country_month', count(DISTINCT [country, month]) FROM clean WHERE country IS NOT NULL
    UNION ALL SELECT 'kpi_by_brand_usecase', count(*) FROM (${kpi_by_brand_usecase})
    UNION ALL SELECT 'kpi_by_usecase', count(DISTINCT usecase) FROM clean
    UNION ALL SELECT 'kpi_dismissal_reasons', least(count(DISTINCT reason), 15) FROM clean
    UNION ALL SELECT 'kpi_dismissal_by_country', count(*) FROM (${dismissal_share}) WHERE grouped_by = 'country'
    UNION ALL SELECT 'kpi_funnel', 4
    UNION ALL SELECT 'kpi_anomalies', count(*) FROM (${anomaly_suite})
)
