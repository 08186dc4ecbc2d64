"""Clickstream analytics implemented as DataFrame transformations."""
