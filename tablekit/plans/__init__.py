"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

When a job reads from files, a database or a topic, its query first stages the table's rows
unchanged in that source, under a working directory, and then runs the production job.

Where a query can be expressed in SQL, it is paired with an independent DuckDB reference
statement. The tests compare their results.
"""
