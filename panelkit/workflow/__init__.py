"""The churn workflow as stages of a ``pyspark.ml.Pipeline``, which can be fitted, resumed, saved and loaded."""
