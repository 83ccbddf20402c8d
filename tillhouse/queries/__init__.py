"""Jobs and reports exposed as functions of ``(spark, folder)``, where ``folder`` is an archive of the raw feeds.

Queries that write data use their own temporary lakehouse and return the stored rows. Each module has
a ``<module>_sql`` counterpart that computes the same results independently in DuckDB SQL.
"""
