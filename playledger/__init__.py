"""A Spark data warehouse that loads JSON listening logs and a song catalogue into a star schema."""

__version__ = "0.1.0"
