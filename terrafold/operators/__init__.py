"""operators of terrafold."""
