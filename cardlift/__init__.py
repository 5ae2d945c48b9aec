"""cardlift: Spark jobs for customer card-programme analytics.

The library cleans raw (bronze) customer, card, transaction, contact and
merchant tables into typed silver tables, profiles their quality, evaluates
a programme with treated and control cohorts, builds point-in-time labels
and features, fits and evaluates an activation propensity model with Spark
ML, and publishes a ranked list of customers to target next.

Every job is a composition of DataFrame operations so that Catalyst plans
it and the work is spread over the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
