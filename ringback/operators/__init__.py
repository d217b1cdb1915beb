"""DataFrame-to-DataFrame transforms over calls, dump lines and messages."""
