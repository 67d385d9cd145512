"""martflow: a Spark-native real-time shop warehouse.

Turns database change logs, access logs and cart / review events into
dimension tables, wide fact tables, event-pattern alerts and dashboard
metrics, all as DataFrame and Structured Streaming jobs.

Package layout:

* ``sources``   - reading the raw tables and topics, change envelopes.
* ``functions`` - column expressions (text parsing, IPv4, time, locations).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - ready-made jobs that read a table folder and return a result.
* ``streaming`` - Structured Streaming forms of the jobs, with checkpoints.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
