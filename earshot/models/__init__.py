"""Factor models: training, solving for user or track factors, and ranking the catalogue.

Spark partitions and shuffles the data into cells of bounded size; NumPy computes on each cell.
"""
