"""Structured Streaming jobs that incrementally update tables from quotes and price updates."""
