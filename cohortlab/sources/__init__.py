"""Readers and writers for the landed survey, mortality and service tables."""
