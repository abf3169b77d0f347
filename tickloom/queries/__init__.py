"""Built-in queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query binds an operator, job or stream to the directory's tables and to default parameters. Any output is written
to a new directory under ``spark.checkpoint.dir``, and streams run until all available input has been processed.

Most queries have an accompanying ``.sql`` file that computes the same result in plain DuckDB SQL, without
optimizing for scale. It is the query's exact specification, and the tests compare results against it.
"""
