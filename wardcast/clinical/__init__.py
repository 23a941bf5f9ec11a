"""Clinical definitions and analyses as DataFrame transformations, independent of storage paths."""
