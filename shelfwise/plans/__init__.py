"""Batch jobs that compose operators, publish the results and report run summaries."""
