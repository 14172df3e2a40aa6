"""Purchase-event analytics on Spark.

Lands purchase events in daily partitions, locates each purchase in a country
by joining its client IPv4 address to a table of network ranges, and builds the
category, product and country reports, exported to files, catalog tables or a
JDBC database.  Every transform is a DataFrame or Spark SQL expression so that
Catalyst plans it and the work stays in the JVM.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
