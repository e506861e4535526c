SELECT country, ${measures} FROM (${suggestions}) WHERE country IS NOT NULL GROUP BY ALL
