"""Fleet GPS analytics on Spark DataFrames and Structured Streaming.

The package turns raw bus position reports (a ping topic, an archived CSV
export, an alert topic and a dashboard key/value log) into the indicators a
fleet dashboard shows: vehicles online, busiest routes, average speed and
congestion, moving/parked/offline counts, speed alerts, latest positions and
point-in-time playback of the fleet.

Layout:

* ``functions``  column expressions (parsing, reprojection, labels, payloads)
* ``sources``    decoders for the raw inputs and stream readers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      batch jobs over a folder of tables
* ``streaming``  Structured Streaming jobs with checkpoints
* ``sinks``      versioned tables and key/value delivery
"""

from fleetpulse.config import MonitorConfig, DEFAULT_CONFIG

__all__ = ["MonitorConfig", "DEFAULT_CONFIG"]
