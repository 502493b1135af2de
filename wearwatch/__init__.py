"""Predictive-maintenance analytics for engine fleets, on Apache Spark."""
