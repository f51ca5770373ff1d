"""Batch jobs that stage intermediate tables and write their outputs."""
