"""Analytical reports on song plays and related app activity."""
