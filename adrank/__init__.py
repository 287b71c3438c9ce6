"""adrank: advertising product recommendations as Spark DataFrame jobs.

From product-view and ad-event logs the package ranks each active advertiser's
products by views and by click-through rate, publishes dated snapshots, keeps
all-time winners and answers reporting queries over the published history.
Every function builds a lazy Spark plan; nothing passes through the driver.
"""

__version__ = "0.1.0"
