"""Built-in queries over a dataset folder.

Each query is a function of `(spark, folder)` that runs the library's jobs on the tables of a
`Dataset` and returns a DataFrame. Streaming queries process all available messages and return
their output. Outputs are written to a scratch folder under `spark.checkpoint.dir`; call the jobs
directly to persist them elsewhere.
"""
