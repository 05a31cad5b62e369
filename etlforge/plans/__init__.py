"""Ready-made jobs. Each public job takes ``(spark, data_dir)``, reads the
landing tables it needs from ``data_dir`` and returns a DataFrame; jobs that
publish results also write them under the session's output folder."""
