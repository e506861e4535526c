SELECT country, medicine,
    format('{:,}', total_suggestions) AS total_label,
    coalesce(printf('%.0f%%', adherence_rate * 100), 'N/A') AS adherence_label,
    coalesce(printf('%.0f%%', acceptance_rate * 100), 'N/A') AS acceptance_label,
    coalesce(printf('%.0f%%', execution_rate * 100), 'N/A') AS execution_label,
    replace(printf('%.1f', acceptance_rate_total * 100), '.0', '') AS acceptance_total_text,
    replace(printf('%.1f', no_action_rate * 100), '.0', '') AS no_action_text
FROM (${kpi_by_country_brand})
