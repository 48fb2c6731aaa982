"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Operators select their input columns by name and ignore the
rest, so extra columns cannot cause name collisions. Offsets are zero-based, end-exclusive and measured in code points.
"""
