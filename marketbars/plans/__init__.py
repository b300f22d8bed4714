"""Batch jobs that compose the operators, write the results and report run status."""
