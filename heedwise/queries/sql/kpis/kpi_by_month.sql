SELECT month, ${measures} FROM (${suggestions}) GROUP BY ALL
