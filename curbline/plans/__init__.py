"""Batch jobs that write to the warehouse: ingestion, plate requests, matching and corrections."""
