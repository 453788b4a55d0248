"""Generic DataFrame operators: dense keys, temporal lookups, conformance joins."""
