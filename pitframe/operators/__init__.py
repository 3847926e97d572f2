"""DataFrame -> DataFrame operators, grouped by domain.

Each operator takes and returns DataFrames, works on all entities at once and
takes ``today``/``now``/``d`` as arguments instead of reading a clock.
"""
