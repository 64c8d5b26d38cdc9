"""Social listening: payload normalisation, topic rules, deduplication,
budgets and the reports over stored mentions."""
