SELECT * EXCLUDE (is_latest),
    printf(
        '%s for %s in %s: %.1f%% (%s of %.0f%% vs historical avg %.1f%%). Z-score: %+.1f',
        metric, dimension, month,
        round_even(round(current_value * 1000, 9), 0) / 10,
        direction,
        round_even(round(abs(current_value / reference_value - 1) * 100, 9), 0),
        round_even(round(reference_value * 1000, 9), 0) / 10,
        round_even(round(z * 10, 9), 0) / 10
    ) AS explanation
FROM (${market_scores})
WHERE is_latest
