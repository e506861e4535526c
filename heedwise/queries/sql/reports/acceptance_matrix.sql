PIVOT (
    SELECT market, medicine, 'usecase_' || column_no AS heading, acceptance_rate_total FROM (${acceptance_heatmap})
)
ON heading IN (
    'usecase_1', 'usecase_2', 'usecase_3', 'usecase_4', 'usecase_5',
    'usecase_6', 'usecase_7', 'usecase_8', 'usecase_9', 'usecase_10'
)
USING max(acceptance_rate_total)
