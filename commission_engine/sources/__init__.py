"""Reading feed tables and landing files, and writing tables."""
