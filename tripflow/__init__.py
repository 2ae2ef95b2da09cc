"""Transform raw taxi and ride-hail trip files into a clean star schema using plain Apache Spark."""

__version__ = "0.2.0"
