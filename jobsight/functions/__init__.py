"""Column expressions for text and the one-pass HTML page scanner."""
