"""Composed plans: the warehouse's tables wired together, and the runnable jobs."""
