SELECT kpi_table, country, medicine, month, usecase, * EXCLUDE (kpi_table, country, medicine, month, usecase)
FROM (
    SELECT 'overall' AS kpi_table, * FROM (${kpi_overall})
    UNION ALL BY NAME SELECT 'by_country' AS kpi_table, * FROM (${kpi_by_country})
    UNION ALL BY NAME SELECT 'by_brand' AS kpi_table, * FROM (${kpi_by_brand})
    UNION ALL BY NAME SELECT 'by_month' AS kpi_table, * FROM (${kpi_by_month})
    UNION ALL BY NAME SELECT 'by_country_brand' AS kpi_table, * FROM (${kpi_by_country_brand})
    UNION ALL BY NAME SELECT 'by_country_month' AS kpi_table, * FROM (${kpi_by_country_month})
    UNION ALL BY NAME SELECT 'by_brand_usecase' AS kpi_table, * FROM (${kpi_by_brand_usecase})
    UNION ALL BY NAME SELECT 'by_usecase' AS kpi_table, * FROM (${kpi_by_usecase})
)
