"""Readers and writers: reviews, business listing, word lists, saved results."""
