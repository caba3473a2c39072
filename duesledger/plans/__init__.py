"""Entry points: settlement jobs that read the input tables and store results.

:mod:`duesledger.plans.jobs` holds the jobs (settle runs, backfill history,
export, merge) with explicit output folders; :mod:`duesledger.plans.reports`
holds one function per report, taking a Spark session and the folder of the
input tables, with the association's standing parameters.
"""
