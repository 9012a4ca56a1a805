"""Operators: functions from DataFrame to DataFrame built from Spark expressions."""
