"""Column expressions for money, text, dates and manually entered cells."""
