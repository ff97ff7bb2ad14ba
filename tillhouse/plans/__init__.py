"""Retail business logic: the lakehouse layers and their downstream reports, checks and models."""
