"""Test suite for packyard."""
