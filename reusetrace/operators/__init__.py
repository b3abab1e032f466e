"""DataFrame operators on traces ``(t, key)`` and closed time ranges ``(lo, hi)``."""
