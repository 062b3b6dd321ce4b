"""plans of terrafold."""
