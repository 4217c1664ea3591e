"""Small example queries over the extracts, each demonstrating a single function or operator.

They show how to express common database administration SQL with this library and are intended
to be copied and adapted.
"""
