"""Composed plans: the layered warehouse and the runnable jobs built on it."""
