"""Tallyhouse: a layered Spark warehouse for the exports of a community commerce platform."""

__version__ = "0.1.0"
