"""Read and write logs, splits, lists, models and reports on any Hadoop file system."""
