SELECT country, medicine, ${measures}
FROM (${suggestions})
WHERE country IS NOT NULL AND medicine IS NOT NULL
GROUP BY ALL
