"""Behavioural analytics for login and access logs, on Spark.

The package turns raw access logs into ranked, explained security alerts and provides queries
for analysts to investigate them. See the README for an overview.
"""

__version__ = "0.1.0"
