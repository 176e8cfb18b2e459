"""Composable DataFrame operators: profiling, cleaning, features and search."""
