"""Sources: the landing listing, staged landing text, and landing files."""
