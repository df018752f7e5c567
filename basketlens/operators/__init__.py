"""Reusable DataFrame operators: range join, top-k, checked broadcast, interval sweeps."""
