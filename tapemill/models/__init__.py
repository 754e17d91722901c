"""Statistical models fitted to bars and trades."""
