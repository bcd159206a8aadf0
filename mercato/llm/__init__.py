"""Operators that turn crawled text into training data: cleaning, deduplication, mixing and formatting."""
