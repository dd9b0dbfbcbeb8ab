"""Reusable DataFrame transformations shared by the analyses, models, jobs and streams."""
