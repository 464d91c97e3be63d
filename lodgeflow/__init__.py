"""lodgeflow: a Spark warehouse for monthly short-term-rental listing extracts.

Raw monthly listing files, census tables and area lookups are loaded as text
(bronze), typed and cleaned (silver), kept as type-2 history, published as a
star schema (gold) and summarised in monthly marts and analyses.  Every step
is a function from DataFrames to a DataFrame, so Catalyst sees one plan.
"""

__all__ = ["functions", "jobs", "operators", "plans", "session", "sources", "streaming", "warehouse"]
