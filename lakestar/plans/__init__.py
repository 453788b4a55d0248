"""The sales warehouse: dimensions, facts, reports, quality checks and load jobs."""
