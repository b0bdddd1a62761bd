"""Point-in-time customer features, profiling, model tuning and ranking on PySpark."""
