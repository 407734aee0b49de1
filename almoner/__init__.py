"""Almoner: donor analytics on Spark, from warehouse tables to scored donors."""

__version__ = "0.1.0"
