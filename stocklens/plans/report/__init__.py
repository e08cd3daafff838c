"""Inventory report plans: individual steps, the data mart, and its maintenance and export."""
