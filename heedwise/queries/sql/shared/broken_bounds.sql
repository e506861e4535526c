-- The rules that the rows of a table `rates`, with a level and the measures, break.
SELECT *
FROM (FROM rates UNPIVOT (current_value FOR metric IN (adherence_rate, no_action_rate, dismissal_rate_total)))
JOIN (
    VALUES
        ('country', 'adherence_rate', 0.50::DOUBLE, 'warning', 'drop'),
        ('country', 'no_action_rate', 0.35, 'warning', 'spike'),
        ('country', 'dismissal_rate_total', 0.40, 'critical', 'spike'),
        ('brand', 'adherence_rate', 0.50, 'warning', 'drop'),
        ('brand', 'no_action_rate', 0.35, 'warning', 'spike')
) rules (level, metric, reference_value, severity, direction) USING (level, metric)
WHERE if(direction = 'drop', current_value < reference_value, current_value > reference_value)
