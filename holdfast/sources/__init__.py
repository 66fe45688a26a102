"""Readers for input tables and file deliveries, and writers for results."""
