"""flowlens: Spark DataFrame operators for botnet flow analytics and sensor anomaly detection.

Subpackages:

* ``sources``   -- readers and ingest jobs for flow records, NetFlow text, zipped captures and sensors.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (encoding, sequences, sketches,
  similarity, host profiling, time series, classification, metrics).
* ``functions`` -- column-level helpers (stable hashing, normal quantiles, small-side joins).
* ``plans``     -- complete jobs that read the tables of a folder and return a result DataFrame.
* ``streaming`` -- Structured Streaming twins of the one-pass operators.
"""

__version__ = "0.1.0"
