"""DataFrame operators: cleaning steps, statistics and analyses."""
