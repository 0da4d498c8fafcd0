"""Rating prediction models and utilities for fitting and tuning them."""
