"""Runnable jobs: each takes ``(spark, base_dir)``, reads the hotel tables under ``base_dir``
and returns the job's result DataFrame (writing its side outputs where the job has any)."""
