"""dartboard: Monte Carlo estimation of pi as Spark DataFrame jobs.

The library throws random "darts" at the square [-1, 1)^2, counts those that
land strictly inside the unit circle and scales the hit share by the square's
area.  Around that core it ships the batch and streaming jobs a team running
such a service needs: request log validation and replay, run and task-report
bookkeeping, cleaning of stored trial points, and statistical checks of the
draws.

Subpackages
-----------
functions  column expressions (draws, hit flags, estimates, scale checks, text)
operators  DataFrame -> DataFrame building blocks
sources    table readers, trial-id generators and table writers
plans      the named batch jobs, each taking (spark, tables_dir)
streaming  Structured Streaming versions of the live jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
