"""Table transforms of each lake layer: silver, facts, marts, reports and checks."""
