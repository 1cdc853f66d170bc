"""Models trained on the feature tables with Spark ML."""
