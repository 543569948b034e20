"""Reusable DataFrame transformations shared by all reports and jobs."""
