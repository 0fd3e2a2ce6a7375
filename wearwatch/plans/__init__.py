"""End-to-end jobs: each takes a SparkSession and the folder holding the input tables and
returns the result DataFrame. Fitted detectors and the clean reading table are shared between
jobs of one session through ``Workspace``."""
