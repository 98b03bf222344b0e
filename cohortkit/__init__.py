"""cohortkit: customer retention and value analytics on Spark DataFrames.

The library turns a table of retail invoice lines into monthly acquisition
cohorts and retention rates, recency / frequency / spend / tenure (RFM)
scores with Gold / Silver / Bronze tiers, tier profiles and densities,
k-means segments with their diagnostics, and one small model per buyer.

Every operator is a ``DataFrame -> DataFrame`` function; the ``plans``
package composes them into ready-made jobs that take a session and a
folder of tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
