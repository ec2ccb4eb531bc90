"""``pyspark.ml.Pipeline`` stages for the encoders, scaler, classifiers and correlation matrix.

They use standard Spark ML params and vectors, so they can be combined with built-in stages, tuned by a
``CrossValidator``, and saved and loaded as part of a ``PipelineModel``.
"""
