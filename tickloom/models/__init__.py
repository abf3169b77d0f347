"""Models fitted to trades and quotes. Every pass over the data is a Spark job; the driver collects only parameters."""
