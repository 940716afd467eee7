"""Readers and writers for the land register, its map layers and files exchanged between jobs."""
