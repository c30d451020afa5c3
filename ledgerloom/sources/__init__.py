"""Sources: landing zones as tables of lines, real landing folders, and the target tables."""
