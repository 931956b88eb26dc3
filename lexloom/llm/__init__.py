"""Operators that prepare a training corpus for language models. Nothing else in the library depends on them."""
