"""Jobs that write: loads, reloads, exports and the pair-clustered layout."""
