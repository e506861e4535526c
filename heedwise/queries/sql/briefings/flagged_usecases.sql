SELECT market, medicine AS brand, usecase,
    ['low acceptance', 'dismissal', 'no action'][rule_no] AS metric,
    [acceptance_rate_total, dismissal_rate_total, no_action_rate][rule_no] AS value,
    total_suggestions AS suggestions, total_suggestions < 50 AS low_volume
FROM (
    SELECT *,
        list_position([acceptance_rate_total < 0.5, dismissal_rate_total > 0.2, no_action_rate > 0.2], true) AS rule_no
    FROM (${kpi_by_market_usecase})
)
WHERE rule_no > 0
