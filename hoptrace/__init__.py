"""hoptrace: per-hop latency analytics for multi-probe packet measurements on Spark.

Probes along a network path (device, radio side, packet core, edge server) each
record the packets of a ping. hoptrace correlates those sightings into traces,
splits each round trip into per-hop delays, corrects the device legs for clock
offset, and reports medians, spreads, histograms and time series. The path is
data (a table of steps), and the same DataFrame operators run in batch and in
Structured Streaming.

Layout:

* ``sources``   - fixed-schema readers and writers, log and capture decoders
* ``functions`` - column expressions (time, units, keys, binary fields)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - named jobs over a folder of tables, returning DataFrames
* ``streaming`` - Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
