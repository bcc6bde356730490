"""Jobs: each public function takes ``(spark, root)``, reads the input tables under
``root`` and returns the job's result as a DataFrame.  Jobs that persist
results (versioned masters, ledgers, exports) write below the session's
working folder (see :mod:`marketlens.sources.store`)."""
