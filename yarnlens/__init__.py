"""yarnlens: block-memory and run-time analytics over Spark-on-YARN logs, as Spark jobs.

The package turns YARN-aggregated container logs into typed block-memory
events, reports on memory activity, containers and executor endpoints,
computes application run times from YARN reports and compares the run times
of pipeline stages.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans and optimises
the whole job; I/O sits at the edges in :mod:`yarnlens.sources`.
"""

__version__ = "0.1.0"
