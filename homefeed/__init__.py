"""Spark jobs for a feed of real-estate listings: publish, archive, roll up and analyse."""

__version__ = "0.1.0"
