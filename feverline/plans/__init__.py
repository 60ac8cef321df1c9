"""Jobs and reports, grouped by subject.

A *report* is a function of ``(spark, data_dir)`` that returns a DataFrame. A *job* takes explicit
input and output paths and keeps tables up to date; its report runs it with a new scratch directory
as output. The ``.sql`` file next to a report is an independent reference query used by the tests.
"""
