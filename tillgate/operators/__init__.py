"""Reusable DataFrame operators: roll-ups, de-duplication, joins, history, checks."""
