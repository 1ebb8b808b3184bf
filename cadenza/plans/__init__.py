"""Logical plans of the warehouse: star builds, reports, checks, analyses and load jobs."""
