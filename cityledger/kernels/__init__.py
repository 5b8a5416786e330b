"""Small NumPy routines that run inside Spark tasks, on data that is already partitioned and bounded in size."""
