"""Structured Streaming jobs: landing arrivals, dimension upkeep, facts and running totals."""
