"""A flight-event lakehouse on open-source Spark: Bronze, Silver and Gold layers and their downstream consumers."""

__version__ = "0.1.0"
