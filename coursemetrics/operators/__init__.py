"""Domain-independent DataFrame operators.

All operators handle skew: they assume a hot key may hold a third of the rows and never send it to a single task.
"""
