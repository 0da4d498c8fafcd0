"""Rating analytics on Spark: load, split, explore, model and serve movie ratings."""

__version__ = "0.1.0"
