"""NumPy kernels that run on bounded batches of data within a single Spark task."""
