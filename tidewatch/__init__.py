"""tidewatch: data and model drift monitoring as Spark jobs.

The package profiles a training baseline, compares each batch of scored
events with it (PSI, Kolmogorov-Smirnov, chi-square, Cramér's V), tracks
live model quality and feature attributions, raises alerts on sustained
drift, and retrains and promotes models. Every operator is a function from
DataFrames to a DataFrame, so one code path serves batch jobs and the
``foreachBatch`` body of the streaming monitor.
"""

__all__ = ["spec", "session"]
