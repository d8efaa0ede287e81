"""Crop-yield analytics on Spark.

Star-warehouse analytics, cleaning and data quality, warehouse construction,
semi-structured sensor data, point-in-time history, table layout, masking and
governance, Structured Streaming jobs and MLlib production models, all written
as DataFrame functions that Catalyst plans and the cluster executes.
"""

from cropspark.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
