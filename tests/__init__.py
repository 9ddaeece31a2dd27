"""Tests for the lotwatch library."""
