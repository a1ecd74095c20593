"""Gold: a star schema of conformed dimensions and facts, each unique at its declared grain."""
