"""seaward: shipment-risk reporting and disruption triage as Spark jobs.

The package is a set of ``DataFrame -> DataFrame`` operators (``seaward.operators``),
scalar column expressions (``seaward.functions``), table readers and writers
(``seaward.sources``), batch jobs that wire them to stored tables (``seaward.plans``)
and Structured Streaming variants of the incremental jobs (``seaward.streaming``).
"""

__version__ = "0.1.0"
