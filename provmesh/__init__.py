"""Provider and practice-site mastering on Apache Spark.

Typed ingest of the registry and encounter feeds, stable practice-site ids, deterministic
provider and site resolution, provider-site links, published gold tables, data-quality
reports, registry history, encounter activity, streaming upkeep and matching of encounters
without a usable NPI. Jobs are listed in :mod:`provmesh.queries`.
"""

__version__ = "0.1.0"
