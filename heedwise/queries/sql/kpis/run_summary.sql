SELECT ${summary} FROM (${suggestions})
