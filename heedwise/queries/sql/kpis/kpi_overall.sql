SELECT ${measures} FROM (${suggestions})
