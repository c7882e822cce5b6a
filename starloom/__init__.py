"""Incremental, audited loading of a retail star schema on Apache Spark."""
