"""Login security rules and reports, implemented as DataFrame transformations.

They never modify a table or read the system clock: time comes from a column or from ``as_of``.
"""
