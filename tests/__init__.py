"""Tests for the landloom library."""
