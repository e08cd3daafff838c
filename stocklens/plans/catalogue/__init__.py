"""Product catalogue jobs: entity resolution, successor chains, classification and assortment."""
