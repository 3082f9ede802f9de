"""General-purpose, skew-resistant DataFrame operators.

A hot key, such as an attacked account or an office gateway, can account for a third of all rows,
possibly within a single second. No operator here sends all rows of a key to one task: each either
pre-aggregates before the shuffle, or splits the key into chunks and reconciles results across chunk
boundaries. Results are exact either way.
"""
