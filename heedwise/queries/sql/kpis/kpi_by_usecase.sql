SELECT usecase, ${measures} FROM (${suggestions}) WHERE usecase IS NOT NULL GROUP BY ALL
