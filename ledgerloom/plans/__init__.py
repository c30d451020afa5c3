"""Composed plans: the feed plan shared by every job, and the jobs themselves."""
