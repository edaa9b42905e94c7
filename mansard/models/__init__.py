"""Statistical models. Spark aggregates the rows into fixed-size statistics, and only those are processed locally."""
