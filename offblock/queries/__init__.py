"""Predefined queries over a data folder.

Every query takes ``(spark, data_dir)``, where ``data_dir`` contains the tables in
``offblock.schema.TABLES`` as ``<name>.parquet``, and returns a DataFrame. Queries that write
data also accept an ``output`` folder, defaulting to a scratch folder that is deleted when the
application exits.

Each module has a companion ``<module>_sql`` with DuckDB SQL reference implementations of its exact
queries, written for clarity rather than speed. The tests validate the Spark results against them.
"""
