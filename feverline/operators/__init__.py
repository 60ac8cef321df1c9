"""``DataFrame -> DataFrame`` transformations used to build the jobs.

Series are stored in long format: a *panel* has one row per series and period, and ``by`` names the
columns that identify a series. Raw records may be heavily skewed toward one series, so they are
always aggregated into a panel first. Per-series operations run only after that, when each series
has at most one row per calendar period.
"""
