"""meteoflow: weather-station analytics as Spark DataFrame jobs.

The package turns station readings (temperature and precipitation), a station
catalog, region member lists and raw delivery lines into climate reports,
kernel-regression temperature forecasts, data-quality reports and
incremental (batch or streaming) ingestion of new deliveries.

Layout:

* ``sources``   -- loading the tables, delimited text files, result writers,
  versioned tables for atomic replacement.
* ``functions`` -- column expressions: usable-value tests, calendar parts,
  exact decimal sums, cyclic angles, haversine distance, kernels, line rules.
* ``operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs, one function per report or job.
* ``streaming`` -- Structured Streaming versions of the delivery jobs.
"""

__version__ = "0.1.0"
