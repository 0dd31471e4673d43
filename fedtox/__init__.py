"""fedtox: toxicity analytics over federated social-media posts, as Spark DataFrame jobs.

The package is a set of composable ``DataFrame -> DataFrame`` functions:

* ``fedtox.sources``    reading raw tables and stage outputs, storing indexes
* ``fedtox.functions``  column expressions (text, time, hashing, statistics)
* ``fedtox.operators``  filters, text jobs, near-duplicate detection, scoring,
                        trends, moderation statistics and model evaluation
* ``fedtox.plans``      composed jobs and named queries over a folder of tables
* ``fedtox.streaming``  Structured Streaming versions of the ingest and daily jobs
"""

from fedtox.schemas import SCORE_COLUMNS

__all__ = ["SCORE_COLUMNS"]
