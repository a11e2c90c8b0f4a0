"""skyfold: batch and streaming analytics for aircraft position feeds on Apache Spark.

The package turns raw ADS-B feeds into typed tables, computes per-trajectory kinematics and
running statistics, assigns positions to airspace sectors and reports crossings, detects
stock price jumps, keeps word counts over text feeds, and measures feed latency and
throughput.  Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves batch tables and, where the operation is
stateless, Structured Streaming.

Layout:

* ``sources``   - reading tables, log files, archives and feeds; writing sinks.
* ``functions`` - column expressions (parsing, geometry, tokenising).
* ``operators`` - relational operators over typed tables.
* ``plans``     - whole jobs over the project tables, one function per job.
* ``streaming`` - stateful streaming jobs with checkpointed state.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
