"""payscope: experiment and in-app purchase analytics for mobile games, on Spark.

The library turns five tables -- players, experiment assignments, store purchases,
offer pop-up events and the raw event-parameter log -- into experiment cohorts, an
offer fact table, control-versus-test offer reports, data-quality checks, event-log
profiles, experiment statistics and streaming roll-ups.

Every operator is a function from DataFrames (plus settings) to a DataFrame built from
Spark built-ins, so Catalyst prunes, pushes down and plans the whole job, and the same
code runs on a laptop or on a cluster.
"""

from payscope.params import ReportParams, TimelineParams

__all__ = ["ReportParams", "TimelineParams"]
