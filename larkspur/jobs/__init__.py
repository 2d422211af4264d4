"""Runnable jobs: each takes ``(spark, folder)``, reads the named tables below ``folder`` and
returns the job's result as a DataFrame."""
