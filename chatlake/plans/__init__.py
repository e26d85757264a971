"""Plans: silver loads, gold tables, reports and quality checks."""
