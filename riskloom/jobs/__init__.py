"""Batch jobs that read and write files. Each can be safely interrupted and rerun."""
