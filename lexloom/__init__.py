"""Lexloom turns tables of fetched web pages into a catalogue of legal documents, on Apache Spark."""

__version__ = "0.1.0"
