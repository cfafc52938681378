"""I/O for input tables, interchange formats, stored outputs and scratch space."""
