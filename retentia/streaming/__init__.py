"""streaming of retentia."""
