"""Jobs over a landing folder.

Every function here takes ``(spark, root, **params)``: it reads the landed
tables below ``root``, composes operators and returns a DataFrame. Jobs that
store data write below the session's checkpoint folder (``spark.checkpoint.dir``)
in a fresh location per run.
"""
