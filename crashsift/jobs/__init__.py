"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the release tables (``gv``, ``crash_event``,
``cdc``, ``edrcollect``, ``edrevent``, ``crash``) and the catalogues
(``make_labels``, ``model_labels``, ``format_text``) as Parquet. Jobs that
write tables put them in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""
