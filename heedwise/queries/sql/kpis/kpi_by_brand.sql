SELECT medicine, ${measures} FROM (${suggestions}) WHERE medicine IS NOT NULL GROUP BY ALL
