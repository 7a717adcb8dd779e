"""Statistical models. Spark reduces the data to fixed-size aggregates, then scores every row."""
