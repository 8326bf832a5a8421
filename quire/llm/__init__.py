"""Operators that prepare text for training language models, each runnable on its own."""
