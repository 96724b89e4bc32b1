"""Whole jobs composed from operators: layers, star load and publish, the daily run, replay."""
