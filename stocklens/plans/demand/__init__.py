"""Invoice-based demand analysis by product, branch and period."""
