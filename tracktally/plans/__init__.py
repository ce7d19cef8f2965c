"""Joins and aggregates of the store's tables, shared by reports, jobs and models."""
