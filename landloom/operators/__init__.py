"""Distributed building blocks: spatial joins, ranking, sampling, encoders and metrics."""
