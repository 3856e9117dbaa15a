"""Tables maintained incrementally by Structured Streaming as responses, files and rows arrive.

Loads can arrive weeks late or be duplicated, so no job uses a watermark: each produces the same table
regardless of batching or arrival order. Every function takes streaming DataFrames and returns a ``LiveTable``.
"""
