"""assayline: Spark-native analytics for industrial analyser telemetry.

Readings from fleets of ore analysers are cleaned, rolled up by hour, screened
for departures from each machine's own rolling baseline, graded for health and
summarised for the fleet.  Every job is a composition of DataFrame operations
so that Catalyst plans it and the cluster runs it; nothing is collected to the
driver except final, bounded results.
"""

__all__ = ["config", "schemas"]
