"""Lazy plans that transform raw trips, places and weather into facts, features and the master table."""
