"""streamtally: word counts, joins, windows, watermarks and keyed state on Spark.

Every operator is a function from DataFrame to DataFrame built from Spark's
own expressions, so Catalyst can push filters into the scan, prune columns
and plan the shuffles. Jobs that read the project's tables live in
``streamtally.plans``; streaming forms with checkpointed state live in
``streamtally.streaming``.
"""

__version__ = "0.1.0"
