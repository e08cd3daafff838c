"""Current stock analysis: location, aging and slow movers."""
