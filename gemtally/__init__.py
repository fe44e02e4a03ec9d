"""Revenue, ad attribution and load-test analytics for a game's purchase and ad traffic, on Spark."""

__version__ = "0.1.0"
