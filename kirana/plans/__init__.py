"""Multi-step jobs built from the operators: cleaning, loading, refresh."""
