"""Integrate a city's trips, places and weather into one table by zone and date using Spark."""

__version__ = "0.1.0"
