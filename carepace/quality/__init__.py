"""Data quality rules for each layer. A rule returns its violating rows, so an empty result means it passed."""
