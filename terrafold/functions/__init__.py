"""functions of terrafold."""
