"""NumPy kernels that process one Arrow batch inside a task, for operations Spark SQL cannot express."""
