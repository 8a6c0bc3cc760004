"""The named batch jobs.

Each module holds pure ``DataFrame -> DataFrame`` transforms plus a ``*_job``
function of ``(spark, base_dir)`` that reads the landed tables under
``base_dir`` and returns the job's result.  ``eventlens.cli`` runs a job and
writes its outputs (and side outputs such as quarantines) to tables.
"""
