"""Business jobs composed from sources, functions and operators."""
