SELECT medicine, usecase, ${measures}
FROM (${suggestions})
WHERE medicine IS NOT NULL AND usecase IS NOT NULL
GROUP BY ALL
