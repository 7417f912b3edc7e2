"""Readers and writers for raw input data, published outputs and mutable tables."""
