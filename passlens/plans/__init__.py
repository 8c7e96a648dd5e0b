"""Pipelines and ready-to-run jobs over a folder of input tables."""
