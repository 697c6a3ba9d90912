"""Reusable DataFrame operators: keys, integrity, mutations, history, sequences, graphs."""
