"""etlforge: batch and streaming ETL building blocks for PySpark.

The package reads raw landing data (delimited text lines, whole-file JSON
documents, relational tables), validates and types it, deduplicates,
cleanses, enriches, aggregates and profiles it, masks personal data and
writes the results to files, catalog tables and relational databases.

Everything is expressed with the DataFrame API so that Catalyst plans the
work; see ``etlforge.plans`` for the ready-made jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
