"""panelcast: growth analytics over weekly snapshots of cumulative counters, on Spark.

The library turns a panel of weekly snapshots (one row per entity per week holding
cumulative listener and play counts) into growth marts, cohort curves, leaderboards,
similarity neighbourhoods, fuzzy-search tables and data-quality reports.  Every
operator is a function from DataFrames to a DataFrame, so Catalyst plans each
output as one query; ``panelcast.jobs`` binds the operators to a folder of tables.
"""

__version__ = "0.1.0"
