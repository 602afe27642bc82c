"""tidewater: order-book quote analytics and log enrichment as Spark DataFrame, SQL and streaming jobs."""

__version__ = "0.1.0"
