"""Jobs that compose operators, write outputs and can be rerun after an interruption."""
