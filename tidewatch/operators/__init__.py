"""DataFrame operators: profiling, drift tests, sampling, metrics, models."""
