"""Column expressions and the NumPy median polish kernel used inside Arrow tasks."""
