"""meterline: reporting on a metered AI inference business, built on Spark.

The library turns raw request logs, daily billing exports, accelerator
capacity readings and rate-limit quotas into cleaned staging tables, two
enriched facts (daily revenue and per-minute token usage) and weekly,
monthly and year-to-date marts, plus data-quality checks, incremental and
streaming refreshes and dimension history.

Every job is a plain function from DataFrames to a DataFrame; reading and
writing happen at the edges (``meterline.sources`` and ``meterline.plans``).
"""

from meterline.session import get_session, shared_dir

__all__ = ["get_session", "shared_dir"]
