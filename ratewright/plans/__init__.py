"""Batch analyses and jobs, composed from the operators and models."""
