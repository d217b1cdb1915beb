"""Training-data operators: token storage, repeats, mixing, search, decontamination, scoring."""
