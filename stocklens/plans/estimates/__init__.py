"""Approximate dashboard metrics from sketches, computed in one pass with only kilobytes shuffled per group."""
