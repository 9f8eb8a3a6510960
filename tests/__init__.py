"""Tests for the spokehouse library."""
