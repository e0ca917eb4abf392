"""Operators: taxonomy rules, classification, de-duplication, merges and image reading."""
