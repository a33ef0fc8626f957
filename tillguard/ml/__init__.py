"""Features and detectors as ``pyspark.ml`` stages, for use with pipelines, tuning and Spark ML persistence.

Input rows need a unique ``row_id`` of type long. Supervised stages also need a ``label``.
"""
