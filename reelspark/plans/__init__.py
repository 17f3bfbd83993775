"""Film-catalogue recipes: the questions, cleaning, enrichment and reports, with their defaults."""
