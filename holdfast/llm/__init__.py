"""Operators that prepare text corpora for training language models. Nothing else in holdfast depends on them."""
