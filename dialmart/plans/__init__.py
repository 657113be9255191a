"""Composed models of the mart and the runnable jobs built from them."""
