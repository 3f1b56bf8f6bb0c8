"""Column-level building blocks: text normalisation, parsers and bands."""
