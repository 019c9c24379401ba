"""Batch jobs that load, repair and publish the warehouse."""
