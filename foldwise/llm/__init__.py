"""Operators for preparing text corpora: cleaning, de-duplication, mixing and tokenising."""
