"""The store register, store histories and comparisons between stores."""
