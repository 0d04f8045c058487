"""Operators that prepare web documents and conversations for language-model training."""
