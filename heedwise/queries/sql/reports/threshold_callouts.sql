SELECT market, medicine, usecase, lower(title) AS metric, page_no,
    row_number() OVER (PARTITION BY market, medicine, page_no ORDER BY usecase_rank, rule_no)::INT AS position,
    position <= 6 AS shown,
    printf('%.0f%% (%s)', rate * 100, title) AS label,
    printf('%.3f', acceptance_rate_total)::DOUBLE AS acceptance_rate,
    printf('%.3f', dismissal_rate_total)::DOUBLE AS dismissal_rate,
    printf('%.3f', no_action_rate)::DOUBLE AS no_action_rate,
    total_suggestions
FROM (${usecase_scorecard}),
LATERAL (
    VALUES
        (1, 'Acceptance Rate', acceptance_rate_total, acceptance_rate_total < 0.5),
        (2, 'Dismissal Rate', dismissal_rate_total, dismissal_rate_total > 0.2),
        (3, 'No Action Rate', no_action_rate, no_action_rate > 0.2)
) rules (rule_no, title, rate, is_broken)
WHERE is_broken
