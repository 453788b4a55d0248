"""Readers and writers for the warehouse's source exports, feeds and landing areas."""
