"""Credit-risk features, with one module per feature block and two profiles per block.

``compact`` contains the application features plus 60 numeric aggregates. It keeps categorical
columns as strings, treats unknown flags and payment delays as 0, and never contains infinities.

``full`` adds per-segment statistics and one column per category level. It leaves unknown values
null, returns 0 for all-null sums, and preserves infinities from division by zero.
"""
