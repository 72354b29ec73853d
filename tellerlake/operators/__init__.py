"""Domain-agnostic DataFrame operators: rules, change history, joins, ranking and graphs."""
