"""streaming of terrafold."""
