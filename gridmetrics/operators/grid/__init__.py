"""Operators on sparse grids.

A grid is a set of ``(grid_id, r, c)`` rows, and one DataFrame can hold any number of grids. Unless
documented otherwise, operators accept raw readings: duplicates are allowed, rows with an incomplete
position are ignored, and a cell's value is the sum of ``v`` over its rows.
"""
